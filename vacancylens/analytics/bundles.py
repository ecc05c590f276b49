"""Market basket analysis of skills that co-occur in postings.

A posting's *basket* is its set of skill labels, so its size is bounded by the skill dictionary. Many postings share a
basket, so the combinatorial steps run on distinct baskets and their counts rather than on individual postings.
"""

from collections.abc import Collection
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancylens.functions.numbers import total, round_to_euros
from vacancylens.functions.vocabulary import LANGUAGE_LABELS
from vacancylens.operators.bridge import tagged_jobs
from vacancylens.operators.joins import with_totals
from vacancylens.operators.materialize import checkpoint
from vacancylens.operators.medians import pooled_medians, value_counts
from vacancylens.settings import MIN_SKILL_POSTINGS


def skill_cooccurrence(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Return the posting counts, lift and median salary for each pair of co-occurring skills."""
    counts = checkpoint(
        value_counts(
            tagged_jobs(jobs, job_skills), [F.col("skills").alias("cell")], "salary_eur"
        )
    )
    baskets = counts.groupBy("cell").agg(F.sum("n").alias("n"))
    labels = baskets.select("*", F.posexplode("cell").alias("place", "skill_a"))
    later_labels = F.slice("cell", F.col("place") + 2, F.array_size("cell"))
    membership = labels.select(
        "cell",
        "skill_a",
        F.explode(later_labels).alias("skill_b"),
        F.lit(1).alias("sign"),
    )

    support = labels.groupBy("skill_a").agg(F.sum("n").alias("n_a"))
    pairs = pooled_medians(counts, membership, ["skill_a", "skill_b"])
    pairs = pairs.join(support, "skill_a").join(
        support.toDF("skill_b", "n_b"), "skill_b"
    )
    lift = (
        F.col("n_rows").cast("double")
        * F.col("n_jobs")
        / (F.col("n_a").cast("double") * F.col("n_b"))
    )
    return with_totals(pairs, jobs.agg(F.count("*").alias("n_jobs"))).select(
        "skill_a",
        "skill_b",
        "n_a",
        "n_b",
        F.col("n_rows").alias("n_both"),
        lift.alias("lift"),
        round_to_euros("median").alias("median_salary_eur"),
    )


def frequent_skill_sets(
    jobs: DataFrame, job_skills: DataFrame, min_postings: int = MIN_SKILL_POSTINGS
) -> DataFrame:
    """Return all skill sets found in at least ``min_postings`` postings. Maximal sets have no frequent superset."""
    baskets = checkpoint(tagged_jobs(jobs, job_skills).select("skills"))
    # FP-growth takes support as a fraction and rounds the count up, so subtract 0.5 from the target count.
    min_support = (min_postings - 0.5) / max(baskets.count(), min_postings)
    mined = (
        FPGrowth(itemsCol="skills", minSupport=min_support).fit(baskets).freqItemsets
    )
    itemsets = checkpoint(
        mined.filter(F.col("freq") >= min_postings).withColumn(
            "items", F.sort_array("items")
        )
    )

    subsets = F.transform("items", lambda label: F.array_remove("items", label))
    non_maximal = (
        itemsets.select(F.explode(subsets).alias("items"))
        .distinct()
        .withColumn("contained", F.lit(True))
    )
    return itemsets.join(non_maximal, "items", "left").select(
        F.array_join("items", ",").alias("skills"),
        F.array_size("items").alias("n_skills"),
        F.col("freq").alias("n_postings"),
        F.col("contained").isNull().alias("is_maximal"),
    )


def skill_learning_path(
    jobs: DataFrame,
    job_skills: DataFrame,
    steps: int = 5,
    excluded: Collection[str] = LANGUAGE_LABELS,
) -> DataFrame:
    """Build a learning path per country by greedily selecting the tool that covers the most additional junior postings.

    A posting is covered once all its tools are learned. Ties are broken by the highest posting count, then by label in
    ascending order. Each iteration processes all countries at once.
    """
    junior_jobs = tagged_jobs(
        jobs.filter("is_junior"), job_skills.filter(~F.col("skill").isin(*excluded))
    )
    baskets = checkpoint(
        junior_jobs.groupBy("country", "skills").agg(F.count("*").alias("n"))
    )
    empty_array = F.array().cast("array<string>")
    progress = (
        baskets.groupBy("country")
        .agg(F.sum("n").alias("n_pool"))
        .withColumn("learned", empty_array)
    )
    step_results = []
    for _ in range(steps):
        progress = checkpoint(
            _select_next_tool(baskets, progress.select("country", "n_pool", "learned"))
        )
        step_results.append(progress)

    path = reduce(DataFrame.unionByName, step_results).withColumn(
        "step", F.array_size("learned")
    )
    cumulative_coverage = F.sum("n_new").over(
        Window.partitionBy("country").orderBy("step")
    )
    return path.select(
        "country",
        "step",
        "skill",
        "n_new",
        cumulative_coverage.alias("n_within_reach"),
        "n_pool",
    )


def _select_next_tool(baskets: DataFrame, progress: DataFrame) -> DataFrame:
    """Append each country's best next ``skill`` to ``learned`` and count the newly covered postings as ``n_new``."""
    skill_gaps = baskets.join(progress, "country").withColumn(
        "missing", F.array_except("skills", "learned")
    )
    candidates = (
        skill_gaps.withColumn("skill", F.explode("missing"))
        .groupBy(*progress.columns, "skill")
        .agg(
            total(F.when(F.array_size("missing") == 1, F.col("n"))).alias("n_new"),
            F.sum("n").alias("n_asking"),
        )
    )
    best = F.min_by(
        F.struct("skill", "n_new"),
        F.struct(-F.col("n_new"), -F.col("n_asking"), "skill"),
    )
    selected = (
        candidates.groupBy(*progress.columns)
        .agg(best.alias("best"))
        .select(*progress.columns, "best.*")
    )
    return selected.withColumn("learned", F.array_append("learned", F.col("skill")))
