"""The end-to-end market study pipeline, from landed pages to the summary, in resumable stages."""

import hashlib
import logging
from functools import partial

from vacancylens.plans.load import transform_pages_to_tables
from vacancylens.plans.reporting import (
    export_extracts,
    run_analysis_reports,
    summarise_extracts,
)
from vacancylens.settings import FOCUS_COUNTRY
from vacancylens.sources import files
from vacancylens.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

STAGES = ("load", "reports", "extracts", "summary")


def refresh_market_study(
    page_folder: str,
    warehouse: Warehouse,
    country: str = FOCUS_COUNTRY,
    stop_after: str = STAGES[-1],
    resume: bool = True,
) -> list[str]:
    """Run the stages up to and including ``stop_after``, and return the names of those that ran.

    Each stage reads the saved output of upstream stages and writes a completion marker. If the previous run is
    incomplete and used the same folder and country, it is resumed unless ``resume`` is false. Every stage fully
    overwrites its outputs, so an interrupted stage is simply rerun.
    """
    actions = {
        "load": partial(transform_pages_to_tables, page_folder, warehouse),
        "reports": partial(run_analysis_reports, warehouse, country),
        "extracts": partial(export_extracts, warehouse),
        "summary": partial(summarise_extracts, warehouse),
    }
    run_args = repr((files.qualify_path(warehouse.spark, page_folder), country))
    marker_folder = _resolve_marker_folder(
        warehouse, hashlib.sha256(run_args.encode()).hexdigest()[:16], resume
    )
    completed_stages = files.list_names(warehouse.spark, marker_folder)
    pending_stages = [
        stage
        for stage in STAGES[: STAGES.index(stop_after) + 1]
        if stage not in completed_stages
    ]
    for stage in pending_stages:
        actions[stage]()
        files.touch(warehouse.spark, files.join_path(marker_folder, stage))
        logger.info("finished stage %s", stage)
    return pending_stages


def _resolve_marker_folder(warehouse: Warehouse, args_hash: str, resume: bool) -> str:
    """Return the latest run's marker folder if resuming an incomplete run with the same arguments, else a new one."""
    spark = warehouse.spark
    run_ids = [
        int(name)
        for name in files.list_names(spark, warehouse.path("progress"))
        if name.isdigit()
    ]
    if not run_ids:
        return warehouse.path("progress", "1", args_hash)
    latest_folder, new_folder = (
        warehouse.path("progress", str(max(run_ids) + offset), args_hash)
        for offset in (0, 1)
    )
    if (
        resume
        and files.exists(spark, latest_folder)
        and STAGES[-1] not in files.list_names(spark, latest_folder)
    ):
        return latest_folder
    # Create the folder now so an abandoned run can't be resumed later, even if this run fails in its first stage.
    files.make_folder(spark, new_folder)
    return new_folder
