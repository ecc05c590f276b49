"""Sessionize sightings to track how long each posting stays visible and when it reappears after a gap."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylens.operators.cleaning import drop_null_ids
from vacancylens.operators.materialize import cached
from vacancylens.schemas import RAW_POSTING_KEY, to_ddl
from vacancylens.streaming.job import LiveTable
from vacancylens.streaming.summaries import accumulate_summaries_by_id

_MICROS_PER_HOUR = 3_600_000_000

# Within the stream, timestamps are represented as epoch microseconds.
_SESSION_SCHEMA = dict.fromkeys(("first_seen", "last_seen", "n_sightings"), "bigint")
_INTERVAL_SCHEMA = {"id": "string", **_SESSION_SCHEMA}


class PostingSessions(LiveTable):
    """One row per session: a maximal sequence of an id's sightings with no gap longer than ``max_gap_hours``.

    Sightings in the same tumbling window of that length always share a session, so each task first pre-aggregates its
    rows to one interval per id and window, which limits skew from promoted postings. The intervals are kept in the
    state store, and each id's sessions are computed with and without the current micro-batch, so a late sighting can
    extend a session or merge two. Only changed sessions are written.
    """

    columns = {
        "id": "string",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
        "n_sightings": "bigint",
    }
    key = ("id", "first_seen")

    def __init__(self, spark: SparkSession, folder: str, max_gap_hours: int = 168):
        super().__init__(spark, folder)
        self.max_gap_micros = max_gap_hours * _MICROS_PER_HOUR

    def updates(self, postings: DataFrame) -> DataFrame:
        """Return new and changed sessions, plus tombstones (``n_sightings`` = 0) for those merged into another."""
        sightings = drop_null_ids(postings).select(
            *RAW_POSTING_KEY, "id", F.unix_micros("fetched_at").alias("seen")
        )
        deduplicated = sightings.dropDuplicates(list(RAW_POSTING_KEY)).dropna(
            subset="seen"
        )
        period = F.col("seen") - F.pmod("seen", F.lit(max(self.max_gap_micros, 1)))
        intervals = accumulate_summaries_by_id(
            deduplicated.select("id", "seen", period.alias("period")),
            _aggregate_by_period,
            to_ddl(_INTERVAL_SCHEMA),
        )
        merged = intervals.select(
            "id",
            _merge_intervals("earlier", self.max_gap_micros).alias("before"),
            _merge_intervals("summaries", self.max_gap_micros).alias("after"),
        )
        removed_starts = F.array_except("before.first_seen", "after.first_seen")
        tombstones = F.transform(
            removed_starts, lambda start: _build_session_struct(start, start, F.lit(0))
        )
        sessions = merged.select(
            "id", F.inline(F.concat(F.array_except("after", "before"), tombstones))
        )
        return sessions.withColumns(
            {name: F.timestamp_micros(name) for name in ("first_seen", "last_seen")}
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        is_tombstone = F.col("n_sightings") == 0
        with cached(batch_df) as sessions:
            self.table.merge(
                sessions.filter(~is_tombstone),
                deletes=sessions.filter(is_tombstone),
                version=version,
            )


def _aggregate_by_period(sightings: pa.Table) -> pa.Table:
    """Aggregate sightings into one interval per id and period."""
    grouped = sightings.group_by(["id", "period"], use_threads=False)
    intervals = grouped.aggregate([("seen", "min"), ("seen", "max"), ("seen", "count")])
    return intervals.select(
        ["id", "seen_min", "seen_max", "seen_count"]
    ).rename_columns(list(_INTERVAL_SCHEMA))


def _merge_intervals(intervals_column: str, max_gap_micros: int) -> Column:
    """Merge an array of intervals into sessions, combining those at most ``max_gap_micros`` apart."""

    def merge(sessions: Column, interval: Column) -> Column:
        start, end, count = (interval[name] for name in _SESSION_SCHEMA)
        latest = F.try_element_at(sessions, F.lit(-1))
        merged = _build_session_struct(
            latest["first_seen"],
            F.greatest(latest["last_seen"], end),
            latest["n_sightings"] + count,
        )
        with_merged_session = F.array_append(
            F.slice(sessions, 1, F.size(sessions) - 1), merged
        )
        with_new_session = F.array_append(
            sessions, _build_session_struct(start, end, count)
        )
        return F.when(
            start - latest["last_seen"] <= max_gap_micros, with_merged_session
        ).otherwise(with_new_session)

    return F.aggregate(
        F.sort_array(intervals_column),
        F.array().cast(f"array<struct<{to_ddl(_SESSION_SCHEMA)}>>"),
        merge,
    )


def _build_session_struct(*values: Column) -> Column:
    return F.struct(
        *[
            value.cast("bigint").alias(name)
            for name, value in zip(_SESSION_SCHEMA, values, strict=True)
        ]
    )
