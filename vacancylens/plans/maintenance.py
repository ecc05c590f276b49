"""Incremental loads that apply new collections to existing tables without a full rebuild."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylens.operators.cleaning import clean_jobs, dedup_keep_first, drop_null_ids
from vacancylens.operators.materialize import checkpoint
from vacancylens.operators.tagging import job_skills_long
from vacancylens.plans.parallel import run_concurrently
from vacancylens.schemas import JOB_SKILLS, JOBS
from vacancylens.sources.files import join_path
from vacancylens.sources.partitioned import PartitionedTable
from vacancylens.sources.versioned import VersionedTable


def jobs_by_country(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the jobs table under ``folder``, partitioned by country."""
    return PartitionedTable(
        spark, join_path(folder, "jobs_by_country"), JOBS, "country"
    )


def bridge_by_skill(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the skill bridge table under ``folder``, partitioned by skill."""
    return PartitionedTable(
        spark, join_path(folder, "job_skills_by_skill"), JOB_SKILLS, "skill"
    )


def versioned_jobs(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the versioned jobs table under ``folder``, with ``id`` as the merge key."""
    return VersionedTable(spark, join_path(folder, "jobs_versions"), JOBS, ["id"])


def versioned_bridge(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the versioned skill bridge table under ``folder``, with all columns as the merge key."""
    return VersionedTable(
        spark, join_path(folder, "job_skills_versions"), JOB_SKILLS, list(JOB_SKILLS)
    )


def write_partitioned(jobs: DataFrame, job_skills: DataFrame, folder: str) -> None:
    """Overwrite both partitioned tables.

    Postings are written without a shuffle because country has low cardinality. The bridge is rebalanced first, so a
    rare skill gets one file instead of one per task, while a skewed skill is still split across many tasks.
    """
    spark = jobs.sparkSession
    run_concurrently(
        spark,
        [
            partial(jobs_by_country(spark, folder).replace, jobs),
            partial(
                bridge_by_skill(spark, folder).replace,
                job_skills.hint("rebalance", "skill"),
            ),
        ],
    )


def reload_country(target: PartitionedTable, incoming: DataFrame, country: str) -> None:
    """Overwrite one country's partition with its incoming postings, excluding ids that exist in other partitions."""
    other_country_ids = target.read().filter(F.col("country") != country).select("id")
    target.replace_partition(
        country, incoming.join(other_country_ids, "id", "left_anti")
    )


def merge_collection(postings: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Merge raw postings into both versioned tables, and return the updated ``jobs`` and ``job_skills``.

    The tables are committed sequentially. If the job stops between commits, rerun it to complete the merge.
    """
    jobs = versioned_jobs(postings.sparkSession, folder)
    job_skills = versioned_bridge(postings.sparkSession, folder)
    upsert_jobs(jobs, clean_jobs(postings))
    merge_job_skills(job_skills, jobs.read(), postings)
    return jobs.read(), job_skills.read()


def upsert_jobs(target: VersionedTable, incoming: DataFrame) -> DataFrame:
    """Upsert cleaned postings into the target by id, writing only the incoming rows. No rows are deleted.

    Returns the updated target with an ``action`` column: 'inserted', 'updated' or 'kept'.
    """
    version = target.next_version()
    target.merge(incoming, version=version)
    current = target.read_with_versions()
    is_upserted = F.col("written_by") == version
    previous_ids = target.read(before=version).select(
        "id", F.lit("updated").alias("action")
    )
    upserted = (
        current.filter(is_upserted)
        .join(previous_ids, "id", "left")
        .fillna({"action": "inserted"})
    )
    unchanged = current.filter(~is_upserted).withColumn("action", F.lit("kept"))
    return upserted.unionByName(unchanged).drop("written_by")


def merge_job_skills(
    target: VersionedTable, jobs: DataFrame, postings: DataFrame
) -> DataFrame:
    """Sync the bridge table with a new collection of raw postings, writing only the inserts and deletes.

    Re-ingested postings have their skills replaced with those extracted from the new text; other postings keep theirs.
    Orphaned rows, null ids and duplicates are removed. Returns each existing or new job-skill pair with its
    ``action``: 'inserted', 'deleted' or 'kept'.
    """
    incoming = job_skills_long(dedup_keep_first(postings, ["title", "description"]))
    pairs = (
        target.read()
        .withColumn("is_fresh", F.lit(False))
        .union(incoming.withColumn("is_fresh", F.lit(True)))
    )
    pair_stats = pairs.groupBy(*JOB_SKILLS).agg(
        F.count_if(~F.col("is_fresh")).alias("n_stored"),
        F.max("is_fresh").alias("is_fresh"),
    )
    unaffected_ids = jobs.select("id").join(
        drop_null_ids(postings).select("id").distinct(), "id", "left_anti"
    )
    should_keep = F.col("is_fresh") | F.col("id").isNotNull()
    action = (
        F.when(F.col("n_stored") == 0, "inserted")
        .when(should_keep, "kept")
        .otherwise("deleted")
    )
    joined = pair_stats.join(unaffected_ids, F.col("job_id") == F.col("id"), "left")
    actions = checkpoint(joined.select(*JOB_SKILLS, "n_stored", action.alias("action")))

    # Rewriting a duplicated pair deduplicates it: the new row replaces all existing copies.
    is_deleted = F.col("action") == "deleted"
    target.merge(
        actions.filter(~is_deleted & (F.col("n_stored") != 1)),
        deletes=actions.filter(is_deleted),
    )
    return actions.filter(F.col("job_id").isNotNull()).drop("n_stored")
