"""The management summary: five KPIs, a country table and a skill table.

The KPIs are derived from the two small tables, so each extract is read only once.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylens.analytics.skills import top_skills
from vacancylens.functions.numbers import finite_or_null, total, round_to_euros
from vacancylens.operators.joins import with_totals
from vacancylens.operators.medians import medians
from vacancylens.operators.ordering import with_sort_position

BASE_COLUMNS = (
    "id",
    "title",
    "company",
    "country",
    "city",
    "created",
    "salary_eur",
    "contract_time",
    "is_junior",
    "is_remote",
)

# Countries with enough salary coverage to report the median as a KPI.
HEADLINE_COUNTRIES = ("gb", "fr")

_SHEET_METRIC_TYPES = {
    "n": "bigint",
    "salary_share": "double",
    "median_salary_eur": "bigint",
    "top_skill": "string",
}
_SHEET_METRIC_BY_KPI = {
    "total_postings": "n",
    "salary_share": "salary_share",
    "top_skill": "top_skill",
}


def report_base(jobs_flat: DataFrame) -> DataFrame:
    """Select the summary's drill-down columns from the postings extract."""
    return jobs_flat.select(*BASE_COLUMNS)


def pivot_country(base: DataFrame) -> DataFrame:
    """Return the posting count, salary count and median salary per upper-cased country, in alphabetical order."""
    return with_sort_position(_country_table(base), "country")


def postings_by_country(base: DataFrame) -> DataFrame:
    """Count postings per upper-cased country for a bar chart."""
    counts = base.groupBy(F.upper("country").alias("country")).agg(
        F.count("*").alias("postings")
    )
    return with_sort_position(counts, "country")


def pivot_skills(skills_long: DataFrame, k: int = 15) -> DataFrame:
    """Return the ``k`` most mentioned skills in the skills extract."""
    return top_skills(skills_long, k)


def kpi_totals(base: DataFrame) -> DataFrame:
    """Return ``(total_postings, salary_share)``, with the share as an unrounded fraction."""
    has_salary = finite_or_null("salary_eur").isNotNull().cast("int")
    return _totals(
        base.select(F.lit(1).alias("postings"), has_salary.alias("n_with_salary"))
    )


def kpi_country_medians(
    base: DataFrame, country_codes: Sequence[str] = HEADLINE_COUNTRIES
) -> DataFrame:
    """Return one row with ``median_<country>`` for each country code, matched case-insensitively."""
    case_variants = [
        "".join(letters)
        for code in country_codes
        for letters in product(*zip(code.lower(), code.upper()))
    ]
    return _headline_medians(
        _country_table(base.filter(F.col("country").isin(case_variants))), country_codes
    )


def kpi_top_skill(skills: DataFrame) -> DataFrame:
    """Return one row with the top-ranked skill, which is null if the skill table is empty."""
    return skills.agg(F.min_by("skill", "sort_pos").alias("top_skill"))


def kpis(countries: DataFrame, skills: DataFrame) -> DataFrame:
    """Compute all KPIs as one row from the country and skill tables."""
    metrics = with_totals(
        _totals(countries), _headline_medians(countries, HEADLINE_COUNTRIES)
    )
    return with_totals(metrics, kpi_top_skill(skills))


def summary_sheet(
    kpi_table: DataFrame, countries: DataFrame, skills: DataFrame
) -> DataFrame:
    """Union the three summary tables as the sections 'kpi', 'country' and 'skill'. Unused metrics are null."""
    kpi_rows = []
    for position, name in enumerate(kpi_table.columns, start=1):
        target_metric = _SHEET_METRIC_BY_KPI.get(name, "median_salary_eur")
        metrics = [
            (F.col(name) if metric == target_metric else F.lit(None))
            .cast(data_type)
            .alias(metric)
            for metric, data_type in _SHEET_METRIC_TYPES.items()
        ]
        kpi_rows.append(
            F.struct(
                F.lit(name).alias("label"), F.lit(position).alias("sort_pos"), *metrics
            )
        )

    sheet = kpi_table.select(
        F.lit("kpi").alias("section"), F.inline(F.array(*kpi_rows))
    )
    for section, table, count_column in (
        ("country", countries, "postings"),
        ("skill", skills, "mentions"),
    ):
        rows = table.withColumnsRenamed(
            {section: "label", count_column: "n"}
        ).withColumn("section", F.lit(section))
        sheet = sheet.unionByName(rows, allowMissingColumns=True).select(*sheet.columns)
    return sheet


def _country_table(base: DataFrame) -> DataFrame:
    return medians(
        base.withColumn("country", F.upper("country")), ["country"], "salary_eur"
    ).select(
        "country",
        F.col("n_rows").alias("postings"),
        F.col("n_values").alias("n_with_salary"),
        round_to_euros("median").alias("median_salary_eur"),
    )


def _totals(counts: DataFrame) -> DataFrame:
    share = F.try_divide(F.sum("n_with_salary"), F.sum("postings"))
    return counts.agg(
        total("postings").alias("total_postings"), share.alias("salary_share")
    )


def _headline_medians(countries: DataFrame, country_codes: Sequence[str]) -> DataFrame:
    return countries.agg(
        *[
            F.max(
                F.when(F.col("country") == code.upper(), F.col("median_salary_eur"))
            ).alias(f"median_{code}")
            for code in country_codes
        ]
    )
