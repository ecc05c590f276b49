"""Predict skills missing from truncated descriptions based on co-occurrence with the visible skills."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylens.models.linear import is_held_out
from vacancylens.operators.bridge import tagged_jobs
from vacancylens.operators.joins import with_totals
from vacancylens.operators.materialize import broadcast_if_small, checkpoint


def suggest_missing_skills(
    jobs: DataFrame, job_skills: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` additional skills for each tagged posting, in columns ``suggestion_1`` onwards.

    A candidate's score is the sum of its conditional probabilities given each visible skill. For evaluation, 20% of
    postings with multiple skills have one held out as ``hidden_skill``. ``baseline`` lists the most frequent skills
    that are not visible in the posting.
    """
    n_skills = F.array_size("skills")
    sampled_skill = F.get(
        "skills", F.pmod(F.xxhash64("id", F.lit("hidden")), n_skills).cast("int")
    )
    tagged_df = tagged_jobs(jobs, job_skills).withColumn(
        "hidden_skill", F.when((n_skills > 1) & is_held_out(), sampled_skill)
    )
    visible = F.array_except("skills", F.array("hidden_skill"))
    postings = checkpoint(
        tagged_df.select(
            "id", n_skills.alias("n_skills"), "hidden_skill", visible.alias("visible")
        )
    )

    baskets = postings.groupBy("visible").agg(F.count("*").alias("n"))
    ranked_df = broadcast_if_small(
        _rank_labels(baskets, job_skills.select("skill").distinct(), k)
    )
    suggestions = [
        F.get("suggested", rank).alias(f"suggestion_{rank + 1}") for rank in range(k)
    ]
    return postings.join(ranked_df, "visible").select(
        "id", "n_skills", "hidden_skill", *suggestions, "baseline"
    )


def suggestion_hit_rates(suggestions: DataFrame) -> DataFrame:
    """Return one row with the hit rates of the suggestions and the baseline on held-out skills."""
    suggested = F.array_compact(
        F.array(
            *[name for name in suggestions.columns if name.startswith("suggestion_")]
        )
    )

    def hit_rate(skills: Column) -> Column:
        return F.avg(F.array_contains(skills, F.col("hidden_skill")).cast("double"))

    return suggestions.filter(F.col("hidden_skill").isNotNull()).agg(
        F.count("*").alias("n_tests"),
        hit_rate(suggested).alias("hit_rate"),
        hit_rate(F.col("baseline")).alias("baseline_hit_rate"),
    )


def _rank_labels(baskets: DataFrame, skills: DataFrame, k: int) -> DataFrame:
    """Return ``(visible, suggested, baseline)`` per distinct basket, padding with frequent skills if few co-occur."""
    exploded_df = baskets.withColumn("skill", F.explode("visible"))
    support = skills.join(
        exploded_df.groupBy("skill").agg(F.sum("n").alias("support")), "skill", "left"
    ).fillna(0)
    skill_pairs = exploded_df.withColumn(
        "companion", F.explode(F.array_remove("visible", F.col("skill")))
    )
    pair_counts = (
        skill_pairs.groupBy("skill", "companion")
        .agg(F.sum("n").alias("n_both"))
        .join(support, "skill")
    )
    # Scale probabilities to integers so that sums are order-independent and ties break deterministically.
    confidence = pair_counts.select(
        "skill",
        "companion",
        F.floor(F.col("n_both") / F.col("support") * 1e9).alias("score"),
    )

    candidates = exploded_df.join(broadcast_if_small(confidence), "skill").filter(
        ~F.array_contains("visible", F.col("companion"))
    )
    scores = candidates.groupBy("visible", "companion").agg(
        F.sum("score").alias("score")
    )
    ranked_candidates = scores.groupBy("visible").agg(
        _collect_sorted_desc("companion", "score").alias("likeliest")
    )
    ranked_df = with_totals(
        baskets.join(ranked_candidates, "visible", "left"),
        support.agg(_collect_sorted_desc("skill", "support").alias("commonest")),
    )
    baseline_skills = F.array_except("commonest", "visible")
    suggested = F.array_union(F.coalesce("likeliest", F.array()), baseline_skills)
    return ranked_df.select(
        "visible",
        F.slice(suggested, 1, k).alias("suggested"),
        F.slice(baseline_skills, 1, k).alias("baseline"),
    )


def _collect_sorted_desc(value_col: str, sort_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(-F.col(sort_col), value_col)))[
        value_col
    ]
