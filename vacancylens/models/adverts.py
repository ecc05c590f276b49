"""Text classifiers that infer attributes missing from a posting's structured fields."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancylens.functions.numbers import total
from vacancylens.models import linear
from vacancylens.models.linear import (
    FIT_COLUMNS,
    HASH_FEATURES,
    is_held_out,
    prefix_terms,
    value_terms,
    word_terms,
)

_PENALTY = 10
_SCORE_DECIMALS = 4


def predict_contract_time(
    jobs: DataFrame, n_features: int = HASH_FEATURES
) -> DataFrame:
    """Predict each posting's probability of being part-time and use it to impute missing contract types."""
    label = F.when(
        F.col("contract_time").isin("full_time", "part_time"),
        F.col("contract_time") == "part_time",
    )
    title_terms = prefix_terms("title", word_terms("title"))
    terms = F.concat(
        value_terms("country", "is_junior"), title_terms, word_terms("description")
    )
    is_part_time = F.coalesce("label", "score") >= 0.5
    return _classify(jobs, label, terms, n_features).select(
        "id",
        F.col("label").isNotNull().alias("labelled"),
        "held_out",
        F.col("score").alias("p_part_time"),
        F.when(is_part_time, "part_time")
        .otherwise("full_time")
        .alias("contract_time_filled"),
        *FIT_COLUMNS,
    )


def detect_untitled_juniors(
    jobs: DataFrame, n_features: int = HASH_FEATURES
) -> DataFrame:
    """Score each description's probability of being a junior role and flag those the title keywords likely missed."""
    is_junior = F.col("label") == 1
    return _classify(
        jobs, F.col("is_junior"), word_terms("description"), n_features
    ).select(
        "id",
        is_junior.alias("is_junior"),
        "held_out",
        F.col("score").alias("junior_score"),
        (~is_junior & (F.col("score") >= 0.5)).alias("likely_missed"),
        *FIT_COLUMNS,
    )


def contract_model_quality(predictions: DataFrame) -> DataFrame:
    """Return one row of held-out evaluation metrics for ``predict_contract_time``."""
    return _evaluate_held_out(
        predictions, F.col("contract_time_filled") == "part_time", "p_part_time"
    )


def junior_model_quality(predictions: DataFrame) -> DataFrame:
    """Return one row of held-out evaluation metrics for ``detect_untitled_juniors``."""
    return _evaluate_held_out(predictions, F.col("is_junior"), "junior_score")


def _classify(
    jobs: DataFrame, label: Column, terms: Column, n_features: int
) -> DataFrame:
    """Train on the labelled postings that are not held out, then score all postings. Texts are tokenized only once."""
    terms_df = jobs.select(
        "id",
        label.cast("double").alias("label"),
        (label.isNotNull() & is_held_out()).alias("held_out"),
        terms.alias("terms"),
    )
    features_df = linear.hash_terms(terms_df, n_features)
    model = linear.fit_logistic(
        features_df.filter(F.col("label").isNotNull() & ~F.col("held_out")), _PENALTY
    )
    return model.score(features_df).withColumn(
        "score", F.round(F.coalesce("score", F.lit(0.0)), _SCORE_DECIMALS)
    )


def _evaluate_held_out(
    predictions: DataFrame, is_positive: Column, score_col: str
) -> DataFrame:
    """Compute held-out accuracy and AUC (the share of correctly ranked positive-negative pairs; ties count as half)."""
    counts_by_score = (
        predictions.filter("held_out")
        .groupBy(score_col)
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
            *linear.fit_aggregates(),
        )
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy(score_col)) - F.col("negatives") / 2
    )
    n_correct = F.when(F.col(score_col) >= 0.5, F.col("positives")).otherwise(
        F.col("negatives")
    )
    n_held_out = total(F.col("positives") + F.col("negatives"))
    return counts_by_score.withColumn(
        "ordered_pairs", F.col("positives") * negatives_below
    ).agg(
        n_held_out.alias("n_held_out"),
        F.try_divide(
            F.sum("ordered_pairs"),
            F.sum("positives").cast("double") * F.sum("negatives"),
        ).alias("auc"),
        F.try_divide(F.sum(n_correct), n_held_out).alias("accuracy"),
        *linear.fit_aggregates(),
    )
