"""Measure data drift between a new collection and the stored table, for review before loading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylens.functions.numbers import finite_or_null, integer_divide
from vacancylens.operators.materialize import broadcast_if_small, checkpoint
from vacancylens.operators.medians import running_counts

_GROUP_KEY = ["country", "measure"]
_DECIMALS = 6


def collection_drift(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compare the distributions of two jobs tables and return ``(country, measure, n_old, n_new, distance)``.

    Salary and description length use the Kolmogorov-Smirnov distance, ignoring missing values. Contract type and flags
    use total variation distance, treating null as a category. Both range from 0 (identical) to 1 (disjoint), are exact
    before rounding to six decimals, and are null if either side has no values.
    """
    unpivoted = _unpivot_measures(stored, is_new=False).union(
        _unpivot_measures(incoming, is_new=True)
    )
    is_counted = ~F.col("is_numeric") | F.col("value").isNotNull()
    counts = checkpoint(
        unpivoted.groupBy(*_GROUP_KEY, "is_numeric", "value", "category").agg(
            F.count_if(is_counted & ~F.col("is_new")).alias("old"),
            F.count_if(is_counted & F.col("is_new")).alias("new"),
        )
    )
    sizes = counts.groupBy(*_GROUP_KEY).agg(
        F.sum("old").alias("n_old"), F.sum("new").alias("n_new")
    )
    cumulative = running_counts(counts.filter("is_numeric"), _GROUP_KEY, ["old", "new"])
    points = (
        counts.filter(~F.col("is_numeric"))
        .select(*_GROUP_KEY, "is_numeric", "old", "new")
        .union(cumulative.select(*_GROUP_KEY, "is_numeric", "old_up_to", "new_up_to"))
    )

    # Cross-multiply to compare proportions over a common denominator. Use decimals, as products can overflow 64 bits.
    abs_diff = F.abs(
        _decimal_product("old", "n_new") - _decimal_product("new", "n_old")
    )
    doubled_numerator = F.when(F.col("is_numeric"), 2 * F.max(abs_diff)).otherwise(
        F.sum(abs_diff)
    )
    denominator = _decimal_product("n_old", "n_new")
    scale = 10**_DECIMALS
    distance = F.when(
        denominator > 0,
        integer_divide(scale * doubled_numerator + denominator, 2 * denominator)
        / scale,
    )
    grouped = points.join(broadcast_if_small(sizes), _GROUP_KEY).groupBy(
        *_GROUP_KEY, "is_numeric", "n_old", "n_new"
    )
    return grouped.agg(distance.alias("distance")).drop("is_numeric")


def _unpivot_measures(jobs: DataFrame, is_new: bool) -> DataFrame:
    """Unpivot to one row per posting and measure, with either a numeric ``value`` or a ``category``."""
    numeric = {
        "salary_mid": finite_or_null("salary_mid"),
        "description_length": F.length("description"),
    }
    categorical = {
        name: F.col(name)
        for name in ("contract_time", "salary_is_predicted", "is_junior", "is_remote")
    }
    categorical["has_salary"] = finite_or_null("salary_mid").isNotNull()
    measures = [
        F.struct(
            F.lit(name).alias("measure"),
            F.lit(name in numeric).alias("is_numeric"),
            numeric.get(name, F.lit(None)).cast("double").alias("value"),
            categorical.get(name, F.lit(None)).cast("string").alias("category"),
        )
        for name in numeric | categorical
    ]
    return jobs.select(
        "country", F.lit(is_new).alias("is_new"), F.inline(F.array(*measures))
    )


def _decimal_product(left_col: str, right_col: str) -> Column:
    return F.col(left_col).cast("decimal(15, 0)") * F.col(right_col).cast(
        "decimal(15, 0)"
    )
