"""Joins between the jobs table and the job-skill bridge table.

The bridge table has no key constraints: pairs may be duplicated, and a job_id may be null or orphaned. Both tables
grow, so neither is ever forced into a broadcast join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylens.operators.materialize import broadcast_if_small
from vacancylens.settings import MIN_SKILL_POSTINGS


def join_skills_jobs(
    job_skills: DataFrame, jobs: DataFrame, columns: Sequence[str] = ("country",)
) -> DataFrame:
    """Return ``(job_id, skill, *columns)`` for each bridge row with a matching posting, preserving duplicates."""
    postings = jobs.select(F.col("id").alias("job_id"), *columns)
    return job_skills.select("job_id", "skill").join(postings, "job_id")


def distinct_skill_pairs(job_skills: DataFrame) -> DataFrame:
    """Return the distinct ``(skill, job_id)`` pairs."""
    return job_skills.select("skill", "job_id").distinct()


def frequent_skills(
    pairs: DataFrame, min_postings: int = MIN_SKILL_POSTINGS
) -> DataFrame:
    """Return ``(skill, n_postings)`` for skills that appear in at least ``min_postings`` of the given pairs."""
    return (
        pairs.groupBy("skill")
        .agg(F.count("*").alias("n_postings"))
        .filter(F.col("n_postings") >= min_postings)
    )


def semi_join_frequent_skills(
    df: DataFrame, frequent_skills_df: DataFrame
) -> DataFrame:
    """Keep the rows whose skill appears in ``frequent_skills_df``."""
    return df.join(
        broadcast_if_small(frequent_skills_df.select("skill")), "skill", "left_semi"
    )


def anti_join_without_skill(
    jobs: DataFrame, job_skills: DataFrame, skill: str
) -> DataFrame:
    """Return the postings without the given skill, including those with no skills."""
    ids_with_skill = (
        job_skills.filter(F.col("skill") == skill)
        .select(F.col("job_id").alias("id"))
        .distinct()
    )
    return jobs.join(ids_with_skill, "id", "left_anti")


def skill_baskets(job_skills: DataFrame) -> DataFrame:
    """Collect each job_id's sorted distinct skills as ``(id, skills)``. The skill dictionary bounds the array size."""
    return job_skills.groupBy(F.col("job_id").alias("id")).agg(
        F.sort_array(F.collect_set("skill")).alias("skills")
    )


def with_skills(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Add a ``skills`` array to every posting, using an empty array for untagged postings."""
    return jobs.join(skill_baskets(job_skills), "id", "left").withColumn(
        "skills", F.coalesce("skills", F.array())
    )


def tagged_jobs(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Return the postings that have at least one skill, with their ``skills`` array."""
    return jobs.join(skill_baskets(job_skills), "id")


def skill_postings(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Return one row per posting and distinct skill, with the posting's columns and ``skill``."""
    return tagged_jobs(jobs, job_skills).select(
        *jobs.columns, F.explode("skills").alias("skill")
    )


def flag_tagged(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Add a ``has_skill`` flag indicating whether the posting has any row in the bridge table."""
    tagged_ids = (
        job_skills.select(F.col("job_id").alias("id"))
        .distinct()
        .withColumn("has_skill", F.lit(True))
    )
    return jobs.join(tagged_ids, "id", "left").fillna({"has_skill": False})
