"""Collect, load and analyse job postings with Spark."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vacancylens.analytics.drift import collection_drift
from vacancylens.operators.cleaning import clean_jobs
from vacancylens.operators.materialize import local_table
from vacancylens.plans import collect, load, maintenance, reporting, study, validation
from vacancylens.plans.archive import PostingArchive
from vacancylens.plans.star_schema import StarSchema
from vacancylens.queries.catalog import all_queries
from vacancylens.schemas import SEARCH_PHRASES, to_ddl
from vacancylens.session import build_session
from vacancylens.settings import COUNTRIES, FOCUS_COUNTRY, PHRASES
from vacancylens.sources.api import HttpSource, MirrorSource
from vacancylens.sources.dataset import read_postings
from vacancylens.sources.files import qualify_path
from vacancylens.sources.jdbc import replace_jdbc_tables
from vacancylens.sources.page_store import PageStore
from vacancylens.sources.warehouse import Warehouse, resolve_dataset_path
from vacancylens.streaming.alerts import SalaryAlerts
from vacancylens.streaming.counts import DailyCoverageMetrics, WeeklySkillDemand
from vacancylens.streaming.ingest import PageIngest
from vacancylens.streaming.job import stream_postings
from vacancylens.streaming.spells import PostingSessions
from vacancylens.streaming.winners import CleanJobs, CountryOverview

logger = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 50
_LIVE_TABLES = {
    "clean-jobs": CleanJobs,
    "country-overview": CountryOverview,
    "weekly-skill-demand": WeeklySkillDemand,
    "coverage-gate": DailyCoverageMetrics,
    "posting-spells": PostingSessions,
}
_FOLDER_HELP = {
    "pages": "the landing folder of page files",
    "warehouse": "the folder of the study's tables and results",
    "postings": "a folder of raw postings in Parquet, such as TARGET/table of the command ingest",
    "target": "the folder of this job's output and progress",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("vacancylens").setLevel(logging.INFO)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {query.purpose}")
        return 0
    try:
        options.run(build_session(options.master), options)
    except load.NoPostingsError as error:
        logger.error("%s", error)
        return 1
    return 0


def _collect(spark: SparkSession, options: argparse.Namespace) -> None:
    """fetch the pages that have not landed yet"""
    if options.mirror:
        source = MirrorSource(PageStore(qualify_path(spark, options.mirror)))
    else:
        source = HttpSource(options.url_template, dict(options.secret))
    phrases = local_table(
        spark, list(enumerate(options.phrases, start=1)), to_ddl(SEARCH_PHRASES)
    )
    collect.collect_pages(
        phrases,
        source,
        options.pages,
        options.countries,
        calls_per_search=options.calls,
        tasks=options.tasks,
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """replace the tables jobs and job_skills from the landed pages"""
    _show(load.transform_pages_to_tables(options.pages, _get_warehouse(spark, options)))


def _reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """run and store the nine standard reports"""
    for name, report in reporting.run_analysis_reports(
        _get_warehouse(spark, options), options.country
    ).items():
        print(name)
        _show(report.orderBy("sort_pos") if "sort_pos" in report.columns else report)


def _extracts(spark: SparkSession, options: argparse.Namespace) -> None:
    """write the three CSV extracts, after the reports"""
    reporting.export_extracts(_get_warehouse(spark, options))


def _summary(spark: SparkSession, options: argparse.Namespace) -> None:
    """compute the management summary from the extracts"""
    _show(reporting.summarise_extracts(_get_warehouse(spark, options)))


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """run load, reports, extracts and summary, going on from an unfinished run"""
    warehouse = _get_warehouse(spark, options)
    study.refresh_market_study(
        options.pages,
        warehouse,
        options.country,
        options.stop_after,
        not options.start_over,
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """copy both tables to a relational database"""
    jobs, job_skills = _get_warehouse(spark, options).tables()
    replace_jdbc_tables(
        {"jobs": jobs, "job_skills": job_skills}, options.jdbc_url, dict(options.secret)
    )


def _validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """split raw postings into accepted ones and a quarantine"""
    _, quarantine = validation.validate_postings(
        read_postings(spark, options.postings), _get_warehouse(spark, options)
    )
    _show(quarantine.groupBy("reasons").count())


def _drift(spark: SparkSession, options: argparse.Namespace) -> None:
    """show how far a collection of raw postings has moved from the stored jobs"""
    baseline, _ = _get_warehouse(spark, options).tables()
    incoming = clean_jobs(read_postings(spark, options.postings))
    _show(collection_drift(baseline, incoming).orderBy("distance", ascending=False))


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """merge a collection of raw postings by id into the tables of earlier collections"""
    tables = maintenance.merge_collection(
        read_postings(spark, options.postings), options.target
    )
    if options.warehouse:
        _get_warehouse(spark, options).replace_tables(*tables)


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """move old postings from the merged tables to their archive"""
    PostingArchive(spark, options.target).run(options.before)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """fold the changes of the merged tables, or of a live table, into a snapshot that is quick to read"""
    merged = [
        maintenance.versioned_jobs(spark, options.target),
        maintenance.versioned_bridge(spark, options.target),
    ]
    for table in (
        [_LIVE_TABLES[options.table](spark, options.target).table]
        if options.table
        else merged
    ):
        table.compact()


def _star(spark: SparkSession, options: argparse.Namespace) -> None:
    """load the warehouse's tables into a star schema for BI tools"""
    StarSchema(spark, options.target).load(
        *_get_warehouse(spark, options).tables(), options.load
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """append the postings of newly landed pages to a table"""
    PageIngest(spark, options.target, options.pages).run()


def _update(spark: SparkSession, options: argparse.Namespace) -> None:
    """bring a live table up to date with newly arrived postings"""
    job = _LIVE_TABLES[options.table](spark, options.target)
    job.catch_up(stream_postings(spark, options.postings))
    _show(job.read())


def _alerts(spark: SparkSession, options: argparse.Namespace) -> None:
    """raise alerts for newly arrived offers far above the stored medians"""
    job = SalaryAlerts(
        spark, options.target, jobs=_get_warehouse(spark, options).tables()[0]
    )
    job.catch_up(stream_postings(spark, options.postings))
    _show(job.read())


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """run one of the ready-made queries over a dataset folder"""
    result = all_queries()[options.name].run(
        spark, resolve_dataset_path(spark, options.data_dir)
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)


def _get_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.namespace, options.buckets)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _parse_secret(argument: str) -> tuple[str, str]:
    """Resolve ``name=VARIABLE`` from the environment, so that secrets need not appear on the command line."""
    name, _, env_var = argument.partition("=")
    if env_var not in os.environ:
        raise argparse.ArgumentTypeError(
            f"the environment variable {env_var!r} is not set"
        )
    return name, os.environ[env_var]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vacancylens", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit doesn't set one"
    )
    parser.add_argument(
        "--namespace", help="the catalog namespace of the warehouse's tables"
    )
    parser.add_argument(
        "--buckets",
        type=int,
        help="bucket a new warehouse's tables by id, so joins need no shuffle",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, argparse.Namespace], None],
        *folders: str,
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for folder in folders:
            subparser.add_argument(folder, help=_FOLDER_HELP[folder])
        return subparser

    secret_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_secret,
        "metavar": "NAME=VARIABLE",
    }
    country_kwargs = {
        "default": FOCUS_COUNTRY,
        "help": "the country of the single-country reports",
    }

    collect_cmd = add_command("collect", _collect, "pages")
    source = collect_cmd.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--url-template",
        help="the API's address, with {country}, {phrase}, {page} and {page_size}",
    )
    source.add_argument(
        "--mirror", help="a folder of page files to collect from instead"
    )
    collect_cmd.add_argument(
        "--secret",
        help="a query parameter whose value is in an environment variable",
        **secret_kwargs,
    )
    collect_cmd.add_argument("--phrases", nargs="+", default=PHRASES)
    collect_cmd.add_argument("--countries", nargs="+", default=COUNTRIES)
    collect_cmd.add_argument(
        "--calls", type=int, help="stop each search after this many calls"
    )
    collect_cmd.add_argument(
        "--tasks",
        type=int,
        default=1,
        help="the number of searches that run at the same time",
    )

    add_command("load", _load, "pages", "warehouse")
    add_command("reports", _reports, "warehouse").add_argument(
        "--country", **country_kwargs
    )
    add_command("extracts", _extracts, "warehouse")
    add_command("summary", _summary, "warehouse")

    refresh_cmd = add_command("refresh", _refresh, "pages", "warehouse")
    refresh_cmd.add_argument("--country", **country_kwargs)
    refresh_cmd.add_argument(
        "--stop-after", choices=study.STAGES, default=study.STAGES[-1]
    )
    refresh_cmd.add_argument(
        "--start-over",
        action="store_true",
        help="ignore the progress of an unfinished run",
    )

    publish_cmd = add_command("publish", _publish, "warehouse")
    publish_cmd.add_argument("jdbc_url")
    publish_cmd.add_argument(
        "--secret",
        help="a connection option whose value is in an environment variable",
        **secret_kwargs,
    )

    add_command("validate", _validate, "postings", "warehouse")
    add_command("drift", _drift, "postings", "warehouse")
    merge_cmd = add_command("merge", _merge, "postings", "target")
    merge_cmd.add_argument(
        "--warehouse",
        help="also replace this warehouse's tables by the merged ones, for reporting",
    )
    archive_cmd = add_command("archive", _archive, "target")
    archive_cmd.add_argument(
        "--before",
        type=date.fromisoformat,
        required=True,
        help="the first day that stays live",
    )
    add_command("compact", _compact, "target").add_argument(
        "--table", choices=_LIVE_TABLES
    )
    star_cmd = add_command("star", _star, "warehouse", "target")
    star_cmd.add_argument(
        "--load",
        type=int,
        required=True,
        help="the number that this load's new members get",
    )

    add_command("ingest", _ingest, "pages", "target")
    add_command("update", _update, "postings", "target").add_argument(
        "--table", choices=_LIVE_TABLES, required=True
    )
    add_command("alerts", _alerts, "postings", "warehouse", "target")

    query_cmd = add_command("query", _query)
    query_cmd.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="a name that the command list shows",
    )
    query_cmd.add_argument(
        "data_dir", help="the folder that holds the input tables as NAME.parquet"
    )
    query_cmd.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    subparsers.add_parser("list", help="list the ready-made queries")
    return parser
