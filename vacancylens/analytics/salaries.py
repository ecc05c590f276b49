"""Salary statistics. All medians and ranks are exact and ignore null, NaN and infinite salaries."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancylens.functions.fields import fixed_eur_rate
from vacancylens.functions.numbers import (
    finite_or_null,
    midpoint,
    percent,
    round_half_away,
    total,
    round_to_euros,
)
from vacancylens.operators.materialize import broadcast_if_small
from vacancylens.operators.medians import (
    medians,
    middle_ranks,
    pooled_medians,
    value_at_rank,
    value_counts,
    value_ranks,
)
from vacancylens.operators.ordering import with_sort_position
from vacancylens.settings import FIXED_EUR_RATES


def salary_medians(jobs: DataFrame) -> DataFrame:
    """Return median salaries per country for all, junior and employer-stated postings, highest overall median first."""
    cohorts = {
        "all": F.lit(True),
        "junior": F.col("is_junior"),
        "non_predicted": ~F.col("salary_is_predicted"),
    }
    report = _cohort_medians(jobs, cohorts).select(
        "country",
        *[
            round_to_euros(f"median_{cohort}").alias(f"median_salary_eur_{cohort}")
            for cohort in cohorts
        ],
        F.col("n_values_all").alias("n_with_salary"),
        F.col("n_values_non_predicted").alias("n_non_predicted"),
    )
    return with_sort_position(
        report, F.desc_nulls_last("median_salary_eur_all"), "country"
    )


def junior_discount(jobs: DataFrame) -> DataFrame:
    """Return the percentage by which each country's junior median salary is below its overall median."""
    discount = 100 * (1 - F.try_divide("median_junior", "median_all"))
    return _cohort_medians(
        jobs, {"all": F.lit(True), "junior": F.col("is_junior")}
    ).select(
        "country",
        round_to_euros("median_all").alias("median_all"),
        round_to_euros("median_junior").alias("median_junior"),
        F.col("n_rows_junior").alias("n_junior"),
        round_half_away(discount, 1).alias("discount_pct"),
    )


def salary_estimate_gap(jobs: DataFrame) -> DataFrame:
    """Return the percentage by which each country's API-estimated median salary exceeds the employer-stated median."""
    cohorts = {
        "estimated": F.col("salary_is_predicted"),
        "stated": ~F.col("salary_is_predicted"),
    }
    gap = 100 * (F.try_divide("median_estimated", "median_stated") - 1)
    return _cohort_medians(jobs, cohorts).select(
        "country",
        *[F.col(f"n_values_{cohort}").alias(f"n_{cohort}") for cohort in cohorts],
        *[
            round_to_euros(f"median_{cohort}").alias(f"median_{cohort}")
            for cohort in cohorts
        ],
        round_half_away(gap, 1).alias("gap_pct"),
    )


def salary_median_reliability(jobs: DataFrame) -> DataFrame:
    """Return each country's median salary, with salary coverage and a 95% confidence interval to assess reliability.

    The interval is distribution-free: its bounds are the salaries 0.98 * sqrt(n) ranks on either side of the median.
    It is null when the sample is too small to contain those ranks.
    """
    n_values = F.col("n_values")
    low_rank = F.floor((n_values + 1) / 2 - 0.98 * F.sqrt(n_values))
    salary_stats = (
        value_ranks(jobs, ["country"], "salary_eur")
        .groupBy("country")
        .agg(
            round_to_euros(midpoint(*map(value_at_rank, middle_ranks()))).alias(
                "median_salary_eur"
            ),
            round_to_euros(value_at_rank(low_rank)).alias("ci_low_eur"),
            round_to_euros(value_at_rank(n_values + 1 - low_rank)).alias("ci_high_eur"),
        )
    )
    coverage = jobs.groupBy("country").agg(
        F.count(finite_or_null("salary_eur")).alias("n_with_salary"),
        percent(F.count(finite_or_null("salary_eur")), F.count("*")).alias(
            "pct_with_salary"
        ),
    )
    return coverage.join(salary_stats, "country", "left")


def country_benchmarks(jobs: DataFrame) -> DataFrame:
    """Return ``(country, country_median)`` for positive medians, broadcast if small for joining to postings."""
    positive_medians = medians(jobs, ["country"], "salary_eur").filter(
        F.col("median") > 0
    )
    return broadcast_if_small(
        positive_medians.select("country", F.col("median").alias("country_median"))
    )


def salary_outliers(jobs: DataFrame, factor: float = 4) -> DataFrame:
    """Return postings whose salary is more than ``factor`` times higher or lower than the country median.

    Typical causes are day rates, zeros and missing or extra digits.
    """
    salary = finite_or_null("salary_eur")
    median = F.col("country_median")
    outlier_side = F.when(salary < median / factor, "low").when(
        salary > median * factor, "high"
    )
    outliers = jobs.join(country_benchmarks(jobs), "country").filter(
        outlier_side.isNotNull()
    )
    return outliers.select(
        "id", "country", "salary_eur", "country_median", outlier_side.alias("side")
    )


def salary_percentile_rank(jobs: DataFrame) -> DataFrame:
    """Compute each salary's percentile rank within its country and seniority level.

    Distinct salaries are ranked and the ranks joined back, so the postings themselves are never sorted.
    """
    group_keys = ["country", "is_junior"]
    ranks = value_ranks(jobs, group_keys, "salary_eur").select(
        *group_keys,
        F.col("value").alias("salary_eur"),
        F.col("n_values").alias("n_peers"),
        (F.col("n_up_to") - F.col("n")).alias("n_below"),
        (F.col("n_up_to") / F.col("n_values")).alias("share_at_or_below"),
    )
    return jobs.join(broadcast_if_small(ranks), [*group_keys, "salary_eur"]).select(
        "id", *ranks.columns
    )


def rolling_salary_median(jobs: DataFrame, days: int = 28) -> DataFrame:
    """Postings per country and day of publication, with the count and median pay of the ``days`` days up to it."""
    keys = ["country", "created"]
    dated_jobs = jobs.filter(F.col("created").isNotNull())
    daily_counts = dated_jobs.groupBy(*keys).agg(F.count("*").alias("n_postings"))
    window_days = daily_counts.withColumn(
        "day", F.explode(F.sequence(F.date_sub("created", days - 1), "created"))
    )
    members = window_days.select(
        F.struct("country", F.col("day").alias("created")).alias("cell"),
        *daily_counts.columns,
        F.lit(1).alias("sign"),
    )
    salary_counts = value_counts(
        dated_jobs, [F.struct(*keys).alias("cell")], "salary_eur"
    )
    return pooled_medians(salary_counts, members, daily_counts.columns).select(
        *daily_counts.columns,
        F.col("n_rows").alias(f"n_postings_{days}d"),
        F.col("n_values").alias(f"n_with_salary_{days}d"),
        round_to_euros("median").alias(f"median_salary_eur_{days}d"),
    )


def reprice_at_dated_rates(
    jobs: DataFrame,
    fx_rates: DataFrame,
    fallback_rates: Mapping[str, float] = FIXED_EUR_RATES,
) -> DataFrame:
    """Convert salaries to euros at the latest rate on or before the publication date, falling back to the fixed rate.

    Rates are forward-filled to daily grain, which turns the as-of join into equi-joins that don't fan out or
    sort the postings.
    """
    daily_rates = broadcast_if_small(_daily_rates(fx_rates))
    last_rate_dates = broadcast_if_small(
        daily_rates.groupBy("country").agg(F.max("day").alias("last_day"))
    )
    lookup_date = F.when(F.col("created").isNotNull(), F.least("created", "last_day"))
    jobs_with_salary = jobs.filter(finite_or_null("salary_mid").isNotNull()).join(
        last_rate_dates, "country", "left"
    )
    rate = F.coalesce("eur_rate", fixed_eur_rate(rates=fallback_rates))
    return (
        jobs_with_salary.withColumn("day", lookup_date)
        .join(daily_rates, ["country", "day"], "left")
        .select(
            "id",
            "country",
            "rate_date",
            rate.alias("eur_rate"),
            (F.col("salary_mid") * rate).alias("salary_eur_dated"),
        )
    )


def _daily_rates(fx_rates: DataFrame) -> DataFrame:
    """Forward-fill rates for each ``day`` from a country's first valid rate to its last.

    Rates for the same country and date are deduplicated by keeping the highest ``rate_id``.
    """
    valid_rates = fx_rates.filter(finite_or_null("eur_rate") > 0)
    rates = valid_rates.groupBy("country", "rate_date").agg(
        F.max_by("eur_rate", "rate_id").alias("eur_rate")
    )
    next_date = F.lead("rate_date").over(
        Window.partitionBy("country").orderBy("rate_date")
    )
    periods = rates.withColumn(
        "until", F.coalesce(F.date_sub(next_date, 1), "rate_date")
    )
    return periods.select(
        *rates.columns, F.explode(F.sequence("rate_date", "until")).alias("day")
    )


def _cohort_medians(jobs: DataFrame, cohorts: Mapping[str, Column]) -> DataFrame:
    """Return one row per country with each cohort's ``median_*``, ``n_rows_*`` and ``n_values_*``, in a single scan."""
    memberships = F.array(
        *[F.when(condition, name) for name, condition in cohorts.items()]
    )
    cohort_jobs = jobs.withColumn("cohort", F.explode(memberships)).filter(
        F.col("cohort").isNotNull()
    )
    agg_exprs = [
        agg_func(F.when(F.col("cohort") == name, F.col(metric))).alias(
            f"{metric}_{name}"
        )
        for name in cohorts
        for metric, agg_func in (
            ("median", F.max),
            ("n_rows", total),
            ("n_values", total),
        )
    ]
    return (
        medians(cohort_jobs, ["country", "cohort"], "salary_eur")
        .groupBy("country")
        .agg(*agg_exprs)
    )
