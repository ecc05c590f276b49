"""Live tables that deduplicate postings by keeping the first sighting, even when sightings arrive out of order.

Each id's first sighting is kept in the state store, so a micro-batch touches only its own ids and reads no per-id table.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylens.analytics.reports import overview_shares
from vacancylens.operators.cleaning import (
    clean_sightings,
    dedup_keep_first,
    drop_null_ids,
)
from vacancylens.schemas import JOBS, RAW_POSTING_KEY, to_ddl
from vacancylens.streaming.job import LiveTable
from vacancylens.streaming.summaries import accumulate_summaries_by_id

_COUNT_FIELDS = dict.fromkeys(
    ("total_jobs", "n_junior", "n_remote", "n_with_salary"), "bigint"
)
_OVERVIEW_SCHEMA = {"country": "string", **_COUNT_FIELDS}


class CleanJobs(LiveTable):
    """Clean jobs with the file_name and pos of their first sighting. Each micro-batch writes only new or changed rows."""

    columns = JOBS | RAW_POSTING_KEY
    key = ("id",)

    def updates(self, postings: DataFrame) -> DataFrame:
        # In a streaming query, current_timestamp() is the micro-batch timestamp and stays the same on replay.
        with_batch_time = postings.withColumn("batch_time", F.current_timestamp())
        first_records = dedup_keep_first(
            with_batch_time, arrival=F.min(F.struct(*RAW_POSTING_KEY, "batch_time"))
        )
        return clean_sightings(
            first_records.filter(F.col("arrival.batch_time") == F.current_timestamp())
        )


class CountryOverview(LiveTable):
    """The per-country overview, maintained incrementally.

    The state holds the count contributions of each id's first sighting per chunk. When an earlier sighting arrives,
    the old contribution is retracted and the new one added, so the counts never need a full recomputation.
    """

    columns = _OVERVIEW_SCHEMA
    key = ("country",)

    def read(self) -> DataFrame:
        return overview_shares(self.table.read())

    def updates(self, postings: DataFrame) -> DataFrame:
        sightings = _compute_count_contributions(drop_null_ids(postings))
        candidates = accumulate_summaries_by_id(
            sightings, _deduplicate_chunk, sightings.schema
        )
        first_records = candidates.select(
            _get_first_record("earlier").alias("holder"),
            _get_first_record("summaries").alias("winner"),
        )
        return first_records.select(
            F.inline(_compute_count_deltas(F.col("holder"), F.col("winner")))
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        counts = (
            self.table.read()
            .union(batch_df)
            .groupBy("country")
            .agg(*[F.sum(name).alias(name) for name in _COUNT_FIELDS])
        )
        self.table.replace(counts.filter(F.col("total_jobs") > 0), version)


def _compute_count_contributions(postings: DataFrame) -> DataFrame:
    """Compute each sighting's contribution to its country's counts, dropping text that is not needed downstream."""
    conditions = (
        F.lit(True),
        F.col("is_junior"),
        F.col("is_remote"),
        F.col("salary_mid").isNotNull(),
    )
    counts = [
        condition.cast("bigint").alias(name)
        for name, condition in zip(_COUNT_FIELDS, conditions)
    ]
    return clean_sightings(postings).select("id", *RAW_POSTING_KEY, "country", *counts)


def _deduplicate_chunk(sightings: pa.Table) -> pa.Table:
    """Keep the first sighting per id, reducing skew from promoted postings before the shuffle."""
    sorted_sightings = sightings.sort_by(
        [(name, "ascending") for name in RAW_POSTING_KEY]
    )
    return sorted_sightings.take(
        pc.index_in(pc.unique(sorted_sightings["id"]), sorted_sightings["id"])
    )


def _get_first_record(array_column: str) -> Column:
    """Return the first sighting in an array, or null if it is empty. Ties are broken by earliest arrival."""
    sort_keys = (*RAW_POSTING_KEY, "batch_time", *_OVERVIEW_SCHEMA)
    return F.array_min(
        F.transform(
            array_column,
            lambda record: F.struct(*[record[name].alias(name) for name in sort_keys]),
        )
    )


def _compute_count_deltas(previous: Column, current: Column) -> Column:
    """Return the count deltas when ``current`` replaces ``previous`` as an id's first sighting, or null if unchanged."""

    def build_delta(sighting: Column, sign: int) -> Column:
        counts = [(sign * sighting[name]).alias(name) for name in _COUNT_FIELDS]
        return F.struct(sighting["country"].alias("country"), *counts)

    addition = build_delta(current, 1)
    retraction = build_delta(previous, -1)
    return F.when(previous.isNull(), F.array(addition)).when(
        current != previous, F.array(addition, retraction)
    )
