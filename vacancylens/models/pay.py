"""Log-salary regression models."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylens.models import linear
from vacancylens.models.linear import (
    FIT_COLUMNS,
    HASH_FEATURES,
    is_held_out,
    prefix_terms,
    value_terms,
    word_terms,
)
from vacancylens.operators.bridge import with_skills
from vacancylens.operators.joins import with_totals
from vacancylens.operators.materialize import (
    broadcast_if_small,
    checkpoint,
    collect_bounded,
    local_table,
)
from vacancylens.operators.medians import medians
from vacancylens.settings import MIN_SKILL_POSTINGS, PLAUSIBLE_SALARY_EUR

_INTERCEPT = "intercept:intercept"
# Feature limit of Spark's exact normal equation solver.
_MAX_FEATURES = 4_096


def adjusted_skill_premium(
    jobs: DataFrame,
    job_skills: DataFrame,
    min_postings: int = MIN_SKILL_POSTINGS,
    penalty: float = 1,
) -> DataFrame:
    """Estimate the salary multiplier for each country, flag and frequent skill, controlling for all the others.

    Returns ``(kind, name, n_rows, factor)`` from a ridge regression on the postings with a plausible salary. The
    intercept's factor is the baseline salary that the other factors multiply.
    """
    flags = F.array(
        *[F.when(F.col(flag), f"flag:{flag}") for flag in ("is_junior", "is_remote")]
    )
    terms = F.concat(
        F.lit([_INTERCEPT]),
        value_terms("country"),
        F.array_compact(flags),
        prefix_terms("skill", "skills"),
    )
    terms_df = checkpoint(
        with_skills(jobs, job_skills).select(
            "id", terms.alias("terms"), _log_salary().alias("label")
        )
    )

    term_counts = (
        terms_df.withColumn("term", F.explode("terms"))
        .groupBy("term")
        .agg(F.count("label").alias("n_fitted"), F.count("*").alias("n_postings"))
    )
    is_feature = F.when(
        F.col("term").startswith("skill:"), F.col("n_postings") >= min_postings
    ).otherwise(F.col("n_fitted") > 0)
    features = collect_bounded(
        term_counts.filter(is_feature).select("term", "n_fitted"),
        _MAX_FEATURES,
        "features",
    )
    train_counts = {"flag:is_junior": 0, "flag:is_remote": 0, **dict(features)}
    n_train = train_counts.get(_INTERCEPT, 0)

    factors = []
    if n_train:
        # Features with zero variance in the training set are uninformative, so their coefficients stay at 0.
        vocabulary = sorted(term for term, n in train_counts.items() if 0 < n < n_train)
        model = linear.fit_ridge(
            linear.vectorise(terms_df.dropna(subset="label"), vocabulary),
            penalty,
            "normal",
        )
        effects = _centre_countries(
            {_INTERCEPT: model.intercept, **dict(zip(vocabulary, model.coefficients))}
        )
        factors = [
            (*term.split(":", 1), n, math.exp(effects.get(term, 0)))
            for term, n in sorted(train_counts.items())
        ]
    return local_table(
        jobs.sparkSession,
        factors,
        "kind string, name string, n_rows bigint, factor double",
    )


def predict_missing_salaries(
    jobs: DataFrame,
    job_skills: DataFrame,
    n_features: int = HASH_FEATURES,
    penalty: float = 10,
) -> DataFrame:
    """Return ``(id, labelled, held_out, predicted_salary_eur)`` and training diagnostics for every posting.

    The model is trained on plausible employer-stated salaries, with 20% held out. Features come from the posting's
    text, location, company, flags and skills. Salary-derived fields are excluded to avoid target leakage.
    """
    is_labelled = F.coalesce(
        ~F.col("salary_is_predicted") & _log_salary().isNotNull(), F.lit(False)
    )
    terms = F.concat(
        value_terms(
            "country", "city", "company", "contract_time", "is_junior", "is_remote"
        ),
        prefix_terms("skill", "skills"),
        prefix_terms("title", word_terms("title")),
        word_terms("description"),
    )
    terms_df = with_skills(jobs.repartition("id"), job_skills).select(
        "id",
        is_labelled.alias("labelled"),
        (is_labelled & is_held_out()).alias("held_out"),
        terms.alias("terms"),
        _log_salary().alias("label"),
    )
    features_df = linear.hash_terms(terms_df, n_features)
    model = linear.fit_ridge(
        features_df.filter(F.col("labelled") & ~F.col("held_out")), penalty, "l-bfgs"
    )
    min_salary, max_salary = map(F.lit, PLAUSIBLE_SALARY_EUR)
    prediction = F.round(
        F.least(F.greatest(F.exp("score"), min_salary), max_salary)
    ).alias("predicted_salary_eur")
    return model.score(features_df).select(
        "id", "labelled", "held_out", prediction, *FIT_COLUMNS
    )


def salary_model_error(jobs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row with the held-out MAE of the model and of a per-country training median baseline."""
    labelled_df = jobs.select("id", "country", "salary_eur").join(
        predictions.filter("labelled"), "id"
    )
    country_rollup = F.explode(F.array("country", F.lit(None)))
    train_medians = broadcast_if_small(
        medians(
            labelled_df.filter(~F.col("held_out")).withColumn(
                "country", country_rollup
            ),
            ["country"],
            "salary_eur",
        )
    )
    overall_median = train_medians.agg(
        F.max(F.when(F.col("country").isNull(), F.col("median"))).alias(
            "overall_median"
        )
    )
    held_out_df = with_totals(
        labelled_df.filter("held_out").join(train_medians, "country", "left"),
        overall_median,
    )
    return held_out_df.agg(
        F.count("*").alias("n_held_out"),
        F.avg(F.abs(F.col("predicted_salary_eur") - F.col("salary_eur"))).alias(
            "mean_absolute_error"
        ),
        F.avg(
            F.abs(F.coalesce("median", "overall_median") - F.col("salary_eur"))
        ).alias("baseline_error"),
        *linear.fit_aggregates(),
    )


def _centre_countries(effects: dict[str, float]) -> dict[str, float]:
    """Mean-centre the country effects and add their mean to the intercept, leaving fitted values unchanged.

    Every posting has one country, so the country indicators are collinear with the intercept. Only the penalty makes
    them identifiable, and it is minimized when their mean effect is zero. On a large table the penalty is so weak that
    floating-point error would otherwise determine the solution.
    """
    country_effects = {
        term: effect for term, effect in effects.items() if term.startswith("country:")
    }
    mean = (
        sum(country_effects.values()) / len(country_effects) if country_effects else 0
    )
    centred = {term: effect - mean for term, effect in country_effects.items()}
    return {**effects, **centred, _INTERCEPT: effects[_INTERCEPT] + mean}


def _log_salary() -> Column:
    return F.when(
        F.col("salary_eur").between(*PLAUSIBLE_SALARY_EUR), F.log("salary_eur")
    )
