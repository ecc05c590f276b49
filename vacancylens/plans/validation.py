"""Validate raw postings and quarantine invalid records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylens.analytics.quality import check_postings
from vacancylens.plans.parallel import run_concurrently
from vacancylens.sources.warehouse import Warehouse


def validate_postings(
    postings: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Save each distinct raw record, unmodified, under ``accepted`` or with its failure reasons under ``quarantine``.

    Returns both outputs, read back from the warehouse. A rerun overwrites them.
    """
    checked = check_postings(postings)
    is_valid = F.col("reasons") == ""
    outputs = {
        "accepted": checked.filter(is_valid).drop("reasons"),
        "quarantine": checked.filter(~is_valid),
    }
    accepted, quarantined = run_concurrently(
        warehouse.spark,
        [partial(warehouse.save, df.distinct(), name) for name, df in outputs.items()],
    )
    return accepted, quarantined
