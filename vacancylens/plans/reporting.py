"""Build the standard reports, BI extracts and summary from warehouse data."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylens.analytics import premium, reports, salaries, summary
from vacancylens.plans import exports
from vacancylens.plans.parallel import run_concurrently
from vacancylens.settings import FOCUS_COUNTRY
from vacancylens.sources.warehouse import Warehouse


def run_analysis_reports(
    warehouse: Warehouse, country: str = FOCUS_COUNTRY
) -> dict[str, DataFrame]:
    """Save the nine standard reports under ``reports``, and return the saved reports keyed by name."""
    jobs, job_skills = warehouse.tables()
    builders = {
        "country_overview": partial(reports.country_overview, jobs),
        "skill_demand_by_country": partial(
            reports.skill_demand_by_country, jobs, job_skills
        ),
        "salary_medians": partial(salaries.salary_medians, jobs),
        "skill_premium": partial(premium.skill_premium, jobs, job_skills),
        "city_breakdown": partial(reports.city_breakdown, jobs, country),
        "segment_skill_demand": partial(
            reports.segment_skill_demand, jobs, job_skills, country
        ),
        "top_companies": partial(reports.top_companies, jobs, country),
        "segment_remote_share": partial(reports.segment_remote_share, jobs, country),
        "contract_share": partial(reports.contract_share, jobs),
    }

    def save_report(name: str, builder: Callable[[], DataFrame]) -> DataFrame:
        return warehouse.save(builder(), "reports", name)

    saved_reports = run_concurrently(
        warehouse.spark, [partial(save_report, *entry) for entry in builders.items()]
    )
    return dict(zip(builders, saved_reports))


def combine_report_metrics(reports_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot and union the reports into one long table: ``(report, sort_pos, measure, label_1, label_2, value)``."""
    return reduce(
        DataFrame.union,
        [_unpivot_report(name, report) for name, report in reports_by_name.items()],
    )


def export_extracts(warehouse: Warehouse) -> None:
    """Write the three BI extracts under ``extracts``, from the tables and the saved skill premium report."""
    jobs, job_skills = warehouse.tables()
    folder = warehouse.path("extracts")
    run_concurrently(
        warehouse.spark,
        [
            partial(exports.export_jobs_flat, jobs, folder),
            partial(exports.export_skills_long, jobs, job_skills, folder),
            partial(
                exports.export_skill_premium,
                warehouse.load("reports", "skill_premium"),
                folder,
            ),
        ],
    )


def summarise_extracts(warehouse: Warehouse) -> DataFrame:
    """Save the three summary tables under ``summary``, and return them as a single summary sheet.

    The tables are computed from the extracts, so they match the data delivered to the BI tools exactly.
    """
    spark = warehouse.spark
    folder = warehouse.path("extracts")
    base = summary.report_base(exports.read_jobs_flat(spark, folder))
    countries, skills = run_concurrently(
        spark,
        [
            partial(
                warehouse.save, summary.pivot_country(base), "summary", "countries"
            ),
            partial(
                warehouse.save,
                summary.pivot_skills(exports.read_skills_long(spark, folder)),
                "summary",
                "skills",
            ),
        ],
    )
    kpis = warehouse.save(summary.kpis(countries, skills), "summary", "kpis")
    return summary.summary_sheet(kpis, countries, skills)


def read_summary(warehouse: Warehouse) -> DataFrame:
    """Read the summary sheet from the latest ``summarise_extracts`` run."""
    return summary.summary_sheet(
        *[warehouse.load("summary", name) for name in ("kpis", "countries", "skills")]
    )


def _unpivot_report(name: str, report: DataFrame) -> DataFrame:
    label_columns = [column for column, dtype in report.dtypes if dtype == "string"]
    measure_columns = [
        column
        for column in report.columns
        if column not in (*label_columns, "sort_pos")
    ]
    first_label, second_label, *_ = [
        *map(F.col, label_columns),
        F.lit(None),
        F.lit(None),
    ]
    wide = report.select(
        (
            F.col("sort_pos")
            if "sort_pos" in report.columns
            else F.lit(1).alias("sort_pos")
        ),
        first_label.cast("string").alias("label_1"),
        second_label.cast("string").alias("label_2"),
        *[F.col(measure).cast("double") for measure in measure_columns],
    )
    unpivoted = wide.unpivot(
        ["sort_pos", "label_1", "label_2"], measure_columns, "measure", "value"
    )
    return unpivoted.select(
        F.lit(name).alias("report"),
        "sort_pos",
        "measure",
        "label_1",
        "label_2",
        "value",
    )
