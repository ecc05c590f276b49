"""Candidate terms that may be missing from the skill dictionary."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylens.functions.text import null_to_empty, words
from vacancylens.operators.bridge import flag_tagged
from vacancylens.operators.joins import with_totals
from vacancylens.operators.materialize import checkpoint


def dictionary_gap_terms(
    jobs: DataFrame,
    job_skills: DataFrame,
    skill_terms: DataFrame,
    min_postings: int = 5,
    min_lift: float = 1.5,
) -> DataFrame:
    """Find out-of-vocabulary words whose postings are at least ``min_lift`` times as likely as average to be tagged.

    Skills tend to be listed together, so a word that co-occurs with known skills is often a skill itself.
    """
    # The join shuffles descriptions by id anyway. Repartitioning explicitly parallelizes tokenizing small tables too.
    postings = flag_tagged(
        jobs.select("id", "description").repartition("id"), job_skills
    )
    # Append a null sentinel to every posting, so that the null group holds the totals.
    tokens = F.array_append(F.array_distinct(words(null_to_empty("description"))), None)
    occurrences = postings.select("has_skill", F.explode(tokens).alias("word"))
    counts = checkpoint(
        occurrences.groupBy("word").agg(
            F.count("*").alias("n_postings"), F.count_if("has_skill").alias("n_tagged")
        )
    )
    totals = (
        counts.filter(F.col("word").isNull())
        .drop("word")
        .toDF("total_jobs", "n_with_skill")
    )
    vocabulary = skill_terms.select(F.explode(words("term")).alias("word")).distinct()
    candidates = counts.dropna().filter(
        (F.col("n_postings") >= min_postings) & (F.col("n_tagged") > 0)
    )
    candidates = with_totals(candidates.join(vocabulary, "word", "left_anti"), totals)

    # Use decimals to compare the threshold exactly: products of counts can overflow bigint or exceed double precision.
    observed = F.col("n_tagged").cast("decimal(19,0)") * F.col("total_jobs")
    expected = F.col("n_postings").cast("decimal(19,0)") * F.col("n_with_skill")
    threshold = Fraction(str(min_lift))
    high_lift_words = candidates.filter(
        observed * threshold.denominator >= expected * threshold.numerator
    )
    return high_lift_words.select(
        *counts.columns,
        (observed.cast("double") / expected.cast("double")).alias("lift")
    )
