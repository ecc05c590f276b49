"""Change tracking for postings: snapshot diffs, version history and detection of reposts under a new id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancylens.functions.numbers import finite_or_null
from vacancylens.functions.text import fingerprint, names_where
from vacancylens.operators.cleaning import (
    dedup_sightings,
    drop_non_finite_bounds,
    drop_null_ids,
)
from vacancylens.operators.joins import join_null_safe
from vacancylens.operators.materialize import broadcast_if_small, checkpoint
from vacancylens.operators.ordering import (
    find_hot_keys,
    assign_range_slices,
    number_runs,
    repartition_by_slice,
)

COMPARED_COLUMNS = (
    "title",
    "company",
    "country",
    "city",
    "created",
    "description",
    "salary_min",
    "salary_max",
    "contract_time",
)
VERSIONED_COLUMNS = ("title", "salary_min", "salary_max", "contract_time")
ADVERT_COLUMNS = ("country", "company", "city", "title", "description")


def snapshot_diff(old_jobs: DataFrame, new_jobs: DataFrame) -> DataFrame:
    """Classify each id in either snapshot as 'new', 'gone', 'changed' or 'same', and list the changed columns."""

    def fingerprint_snapshot(jobs: DataFrame, side: str) -> DataFrame:
        fingerprints = F.struct(
            *[fingerprint(name).alias(name) for name in COMPARED_COLUMNS]
        )
        salary = finite_or_null("salary_eur").alias(f"{side}_salary_eur")
        return drop_non_finite_bounds(jobs).select(
            "id", fingerprints.alias(side), salary
        )

    joined = fingerprint_snapshot(old_jobs, "old").join(
        fingerprint_snapshot(new_jobs, "new"), "id", "full"
    )
    changed_columns = names_where(
        {name: F.col("old")[name] != F.col("new")[name] for name in COMPARED_COLUMNS}
    )
    status = (
        F.when(F.col("old").isNull(), "new")
        .when(F.col("new").isNull(), "gone")
        .when(changed_columns != "", "changed")
        .otherwise("same")
    )
    return joined.select(
        "id",
        status.alias("status"),
        changed_columns.alias("changed_columns"),
        "old_salary_eur",
        "new_salary_eur",
    )


def posting_history(postings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of an id's sightings with the same title, salary and contract.

    A version is valid until the next one is first seen, so ``valid_to`` is null for the current version.
    """
    cleaned = drop_non_finite_bounds(drop_null_ids(postings))
    sightings = dedup_sightings(cleaned, "id", "fetched_at", *VERSIONED_COLUMNS)
    runs = number_runs(
        sightings,
        "id",
        ["fetched_at", "file_name", "pos"],
        VERSIONED_COLUMNS,
        find_hot_keys(postings, "id"),
    )

    # Also emit each sighting under the previous version to derive that version's valid_to without a self-join.
    version_no = F.explode(
        F.sequence(F.greatest(F.col("run_no") - 1, F.lit(1)), "run_no")
    )
    is_own_version = F.col("version_no") == F.col("run_no")
    versions = (
        runs.withColumn("version_no", version_no)
        .groupBy("id", "version_no")
        .agg(
            F.max(F.when(is_own_version, F.struct(*VERSIONED_COLUMNS))).alias("values"),
            F.min("fetched_at").alias("valid_from"),
            F.min(F.when(~is_own_version, F.col("fetched_at"))).alias("valid_to"),
            F.count_if(is_own_version).alias("n_sightings"),
        )
    )
    return versions.select(
        "id",
        F.col("version_no").cast("int"),
        "values.*",
        "valid_from",
        "valid_to",
        "n_sightings",
    )


def repost_chains(jobs: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Sessionize postings of the same advert into repost chains, splitting at gaps longer than ``max_gap_days``.

    A posting with a null company or date forms its own chain. Adverts are compared by SHA-256 hash, so their text is
    read once and never shuffled.
    """
    singleton_id = F.when(
        F.col("company").isNull() | F.col("created").isNull(), F.col("id")
    )
    advert_hash = F.unhex(
        F.sha2(F.to_json(F.struct(*ADVERT_COLUMNS, singleton_id.alias("id"))), 256)
    )
    hashed = checkpoint(jobs.select("id", "created", advert_hash.alias("advert")))
    hot_keys = find_hot_keys(hashed, "advert")

    non_skewed = hashed.filter(~F.col("advert").isin(*hot_keys)).withColumn(
        "n", F.lit(1)
    )
    chains = _assign_batches_to_chains(non_skewed, max_gap_days).drop("n")
    if hot_keys:
        chains = chains.unionByName(
            _chain_skewed_adverts(
                hashed.filter(F.col("advert").isin(*hot_keys)), max_gap_days
            )
        )
    return chains.select(
        "id",
        "chain_id",
        F.col("repost_no").cast("int"),
        F.col("chain_size").cast("int"),
        F.datediff("created", "first_created").alias("days_since_first"),
    )


def _chain_skewed_adverts(postings: DataFrame, max_gap_days: int) -> DataFrame:
    """Build chains for hot keys from counts per day and range slice, then number the postings within each batch."""
    sliced = assign_range_slices(postings, "advert", "created", "id")
    batch_key = ["advert", "created", "slice"]
    batches = sliced.groupBy(*batch_key).agg(
        F.count("*").alias("n"), F.min("id").alias("id")
    )
    joined = join_null_safe(
        sliced,
        broadcast_if_small(
            _assign_batches_to_chains(batches, max_gap_days).drop("id", "n")
        ),
        batch_key,
    )
    offset_in_batch = (
        F.row_number().over(Window.partitionBy(*batch_key).orderBy("id")) - 1
    )
    return (
        repartition_by_slice(joined)
        .withColumn("repost_no", F.col("repost_no") + offset_in_batch)
        .drop("slice")
    )


def _assign_batches_to_chains(batches: DataFrame, max_gap_days: int) -> DataFrame:
    """Assign each batch of ``n`` consecutive same-day postings to a chain. ``id`` is the batch's first posting id."""
    by_advert = Window.partitionBy("advert").orderBy("created", "id")
    flagged = batches.withColumn(
        "breaks", F.datediff("created", F.lag("created").over(by_advert)) > max_gap_days
    )
    by_chain = Window.partitionBy("advert", "chain_no").orderBy("created", "id")
    whole_chain = by_chain.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return flagged.withColumn("chain_no", F.count_if("breaks").over(by_advert)).select(
        *batches.columns,
        F.first("id").over(by_chain).alias("chain_id"),
        F.first("created").over(by_chain).alias("first_created"),
        (F.sum("n").over(by_chain) - F.col("n")).alias("repost_no"),
        F.sum("n").over(whole_chain).alias("chain_size"),
    )
