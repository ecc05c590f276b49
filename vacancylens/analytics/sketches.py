"""Approximate aggregates with stated error bounds, computed from mergeable sketches of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylens.functions.dates import utc_day, week_start
from vacancylens.functions.numbers import finite_or_null
from vacancylens.operators.bridge import with_skills
from vacancylens.operators.joins import with_totals
from vacancylens.operators.materialize import checkpoint
from vacancylens.settings import MIN_SKILL_POSTINGS

PERCENTILES = (10, 25, 50, 75, 90)

# A quantile sketch has a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Number of evenly spaced quantiles that approximate a salary distribution when another is subtracted from it.
_GRID_SIZE = 1_000
# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_LOG_REGISTERS = 14
# A frequent-items sketch of this size has an error below 0.1% of the row count, regardless of row order.
_MAX_TRACKED_NAMES = 6_000
# Midpoint between the share at which a company must be reported (1%) and the share below which it must not (0.8%).
_MIN_REPORTED_SHARE = 0.009


def approx_salary_quantiles(jobs: DataFrame) -> DataFrame:
    """Estimate five salary percentiles per country, by publication month and for 'all', within 1% rank error."""
    month = F.coalesce(
        F.substring(F.col("created").cast("string"), 1, 7), F.lit("unknown")
    )
    jobs_with_salary = jobs.filter(finite_or_null("salary_eur").isNotNull())
    periods = jobs_with_salary.withColumn(
        "period", F.explode(F.array(F.lit("all"), month))
    )
    stats = periods.groupBy("country", "period").agg(
        F.count("*").alias("n_with_salary"),
        F.percentile_approx(
            "salary_eur", [pct / 100 for pct in PERCENTILES], _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    rows = stats.select(
        "*",
        F.inline(F.arrays_zip(F.lit(list(PERCENTILES)), "quantiles")).alias(
            "pct", "salary_eur"
        ),
    )
    return rows.select("country", "period", "pct", "n_with_salary", "salary_eur")


def reach_summaries(postings: DataFrame) -> DataFrame:
    """Compute row counts and HyperLogLog sketches of ids and companies per country and fetch week."""

    def build_hll_sketch(name: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        return F.hll_sketch_agg(
            F.when(F.col(name).isNotNull(), F.xxhash64(name)), _LOG_REGISTERS
        )

    return postings.groupBy(
        "country", week_start(utc_day("fetched_at")).alias("week_start")
    ).agg(
        F.count("*").alias("n_rows"),
        build_hll_sketch("id").alias("postings"),
        build_hll_sketch("company.display_name").alias("companies"),
    )


def approx_distinct_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct postings and companies per country, by week and for 'all', within 5%.

    Only the sketches from ``reach_summaries`` are needed.
    """
    periods = sketches.withColumn(
        "period", F.explode(F.array(F.lit("all"), F.col("week_start").cast("string")))
    )
    return periods.groupBy("country", "period").agg(
        F.sum("n_rows").alias("n_rows"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
            for name in ("postings", "companies")
        ],
    )


def approx_top_companies(postings: DataFrame) -> DataFrame:
    """Find each country's most frequent companies, with counts accurate to within 0.2% of its rows.

    The result includes every company with at least 1% of the rows and none with less than 0.8%.
    """
    names = postings.select(
        "country", F.col("company.display_name").alias("company")
    ).dropna(subset="company")
    top_k = F.call_function(
        "approx_top_k",
        "company",
        F.lit(int(2 / _MIN_REPORTED_SHARE)),
        F.lit(_MAX_TRACKED_NAMES),
    )
    countries = names.groupBy("country").agg(
        top_k.alias("leaders"), F.count("*").alias("country_rows")
    )
    companies = countries.select(
        "country", F.inline("leaders").alias("company", "approx_rows"), "country_rows"
    )
    return companies.filter(
        F.col("approx_rows") >= F.col("country_rows") * _MIN_REPORTED_SHARE
    )


def approx_skill_premium(
    jobs: DataFrame, job_skills: DataFrame, min_postings: int = MIN_SKILL_POSTINGS
) -> DataFrame:
    """Estimate the median salary with and without each frequent skill, within 1% rank error in each group.

    One pass sketches the overall and per-skill salary distributions, and the "without" distribution is their
    difference. This is accurate as long as the skill accounts for at most half of the salaries. For the few skills
    above that, a second pass sketches the remaining postings directly.
    """
    grid = F.expr(
        f"array({', '.join(f'{step / _GRID_SIZE}D' for step in range(1, _GRID_SIZE + 1))})"
    )
    postings = with_skills(
        jobs.select("id", finite_or_null("salary_eur").alias("salary")), job_skills
    )
    exploded = postings.withColumn(
        "skill", F.explode(F.array_append("skills", F.lit(None).cast("string")))
    )
    sketches = checkpoint(
        exploded.groupBy("skill").agg(
            F.count("*").alias("n_postings"),
            F.count("salary").alias("n_with"),
            F.percentile_approx("salary", grid, _QUANTILE_ACCURACY).alias("grid"),
        )
    )
    overall = sketches.filter(F.col("skill").isNull()).agg(
        F.max("n_with").alias("n_all"), F.max("grid").alias("grid_all")
    )
    skills = with_totals(
        sketches.filter(
            F.col("skill").isNotNull() & (F.col("n_postings") >= min_postings)
        ),
        overall,
    )
    skills = skills.withColumn("n_without", F.col("n_all") - F.col("n_with")).filter(
        F.least("n_with", "n_without") > 0
    )

    # Safe to collect: there are fewer of these skills than twice the mean number of labels per posting.
    dominant = [
        row.skill
        for row in skills.filter(F.col("n_with") > F.col("n_without"))
        .select("skill")
        .collect()
    ]
    median_without = _approx_median_without_skill()
    if dominant:
        complement = postings.select(
            "salary",
            F.explode(F.array_except(F.lit(dominant), "skills")).alias("skill"),
        )
        direct = complement.groupBy("skill").agg(
            F.percentile_approx("salary", 0.5, _QUANTILE_ACCURACY).alias("direct")
        )
        skills, median_without = skills.join(direct, "skill", "left"), F.coalesce(
            "direct", median_without
        )

    estimates = skills.select(
        "skill",
        "n_with",
        "n_without",
        F.element_at("grid", _GRID_SIZE // 2).alias("approx_median_with"),
        median_without.alias("approx_median_without"),
    )
    return estimates.withColumn(
        "approx_diff_eur", F.col("approx_median_with") - F.col("approx_median_without")
    )


def _approx_median_without_skill() -> Column:
    """Return the lowest overall quantile with at least half of the salaries without the skill at or below it."""

    def is_at_or_above_median(salary: Column, index: Column) -> Column:
        max_skill_rank = (index + 1) * F.col("n_all") - _GRID_SIZE * F.col(
            "n_without"
        ) / 2
        max_steps = F.least(
            F.floor(max_skill_rank / F.col("n_with")), F.lit(_GRID_SIZE)
        )
        return (max_steps >= 0) & F.coalesce(
            F.get("grid", max_steps.try_cast("int")) > salary, F.lit(True)
        )

    return F.array_min(F.filter("grid_all", is_at_or_above_median))
