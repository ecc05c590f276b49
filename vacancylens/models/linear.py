"""Linear models over *terms*: an array of distinct strings per row, each representing a binary feature."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylens.functions.text import words
from vacancylens.operators.materialize import checkpoint

HELD_OUT_SHARE = 0.2

# Number of hash buckets. Each has a coefficient that is broadcast to every task on every iteration. Increase this for
# a corpus with far more distinct terms than buckets.
HASH_FEATURES = 2**16

# Training diagnostic columns added to scored rows.
FIT_COLUMNS = ("n_iterations", "converged")

# Training stops when the loss improves by less than the tolerance over 20 iterations. This cap is only a safeguard.
_MAX_ITERATIONS = 1_000
_FIT_PARAMS = {"tol": 1e-4, "maxIter": _MAX_ITERATIONS, "standardization": False}
_ROWS_PER_TASK = 100_000


def is_held_out(
    posting_id: Column | str = "id", fraction: float = HELD_OUT_SHARE
) -> Column:
    """Flag roughly ``fraction`` of ids as held out. The split hashes only the id, so it is stable across runs."""
    return F.xxhash64(posting_id) / 2.0**64 + 0.5 < fraction


def prefix_terms(prefix: str, values: Column | str) -> Column:
    """Convert an array of values to terms of the form 'prefix:value'."""
    return F.transform(values, lambda value: F.concat(F.lit(f"{prefix}:"), value))


def value_terms(*columns: str) -> Column:
    """Build a 'column:value' term for each non-null column."""
    return F.array_compact(
        F.array(
            *[
                F.concat(F.lit(f"{name}:"), F.col(name).cast("string"))
                for name in columns
            ]
        )
    )


def word_terms(text: Column | str) -> Column:
    """Return the distinct words in the full text."""
    return F.array_distinct(words(text))


def hash_terms(df: DataFrame, n_features: int = HASH_FEATURES) -> DataFrame:
    """Replace ``terms`` with a hashed sparse ``features`` vector, without a vocabulary or frequency cutoff."""
    encoder = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=n_features, binary=True
    )
    return checkpoint(encoder.transform(df).drop("terms"))


def vectorise(df: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Replace ``terms`` with a sparse ``features`` vector over a fixed vocabulary, so coefficients map back to terms.

    Out-of-vocabulary terms are ignored. An empty vocabulary produces a single all-zero feature.
    """
    encoder = CountVectorizerModel.from_vocabulary(
        list(vocabulary) or [""], "terms", "features", binary=True
    )
    return checkpoint(encoder.transform(df).drop("terms"))


@dataclass(frozen=True)
class TermModel:
    """A fitted model. With no training rows or a constant label, ``fitted`` is None and it predicts the mean label."""

    mean_label: float | None
    fitted: Model | None = None

    @property
    def intercept(self) -> float | None:
        """The fitted intercept, or the mean label if no model was fitted."""
        return self.fitted.intercept if self.fitted else self.mean_label

    @property
    def coefficients(self) -> list[float]:
        """The coefficient of each feature."""
        return self.fitted.coefficients.toArray().tolist() if self.fitted else []

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score`` (the regression prediction or positive-class probability) and the ``FIT_COLUMNS``."""
        n_iterations = self.fitted.summary.totalIterations if self.fitted else 0
        df = df.withColumns(
            dict(
                zip(
                    FIT_COLUMNS,
                    [F.lit(n_iterations), F.lit(n_iterations < _MAX_ITERATIONS)],
                )
            )
        )
        if self.fitted is None:
            return df.withColumn("score", F.lit(self.mean_label).cast("double"))
        is_classifier = isinstance(self.fitted, LogisticRegressionModel)
        score = (
            vector_to_array("probability")[1] if is_classifier else F.col("prediction")
        )
        return self.fitted.transform(df).select(*df.columns, score.alias("score"))


def fit_aggregates() -> list[Column]:
    """Return aggregate expressions that propagate the ``FIT_COLUMNS`` from scored rows to an evaluation report."""
    return [F.max(name).alias(name) for name in FIT_COLUMNS]


def fit_ridge(df: DataFrame, penalty: float, solver: str) -> TermModel:
    """Fit a ridge regression, minimizing the squared errors of ``label`` plus ``penalty`` times the squared L2 norm.

    The 'normal' solver accumulates the normal equations in one pass and is exact, for up to 4,096 features.
    The 'l-bfgs' solver is iterative.
    """
    n_rows, mean, stddev = df.agg(
        F.count("*"), F.avg("label"), F.round(F.stddev_pop("label"), 10)
    ).first()
    if not stddev:
        return TermModel(mean)
    # Spark's penalty is relative to the mean squared error and is divided by the label's standard deviation.
    ridge = LinearRegression(
        regParam=penalty * stddev / n_rows, solver=solver, **_FIT_PARAMS
    )
    return TermModel(mean, ridge.fit(_order_deterministically(df, n_rows)))


def fit_logistic(df: DataFrame, penalty: float) -> TermModel:
    """Fit a logistic regression on the 0/1 ``label``. The penalty is absolute, so its effect shrinks with more data."""
    n_rows, mean = df.agg(F.count("*"), F.avg("label")).first()
    if mean in (None, 0, 1):
        return TermModel(mean)
    logistic = LogisticRegression(regParam=penalty / n_rows, **_FIT_PARAMS)
    return TermModel(mean, logistic.fit(_order_deterministically(df, n_rows)))


def _order_deterministically(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition and sort by id for a deterministic summation order, since the optimizer amplifies rounding errors."""
    return df.repartition(
        math.ceil(n_rows / _ROWS_PER_TASK), "id"
    ).sortWithinPartitions("id")
