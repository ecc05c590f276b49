"""Test that streaming sessionization matches the batch result without a Python call per id."""

import random
from datetime import timedelta

from pyspark.sql import functions as F

from tests.builders import NOON, build_postings_df, values
from vacancylens.streaming.job import stream_postings
from vacancylens.streaming.spells import PostingSessions


def reference_spells(records):
    sessions = []
    for posting_id, day, _ in sorted(set(records)):
        if sessions and sessions[-1][0] == posting_id and day - sessions[-1][2] <= 7:
            sessions[-1] = (posting_id, sessions[-1][1], day, sessions[-1][3] + 1)
        else:
            sessions.append((posting_id, day, day, 1))
    return sessions


def test_sessions_are_correct_after_each_batch_without_python_state(
    spark, tmp_path, capsys
):
    rng = random.Random(1)
    records = [(str(rng.randrange(40)), rng.randrange(90), pos) for pos in range(400)]
    day_offsets = [
        ((F.unix_seconds(name) - NOON.timestamp()) / 86_400).alias(name)
        for name in ("first_seen", "last_seen")
    ]
    job = PostingSessions(spark, tmp_path / "job")
    input_path = str(tmp_path / "inbox")
    ingested_records = []
    for _ in range(3):
        batch = rng.choices(records, k=200)
        ingested_records += batch
        rows = [
            {"id": posting_id, "fetched_at": NOON + timedelta(days=day), "pos": pos}
            for posting_id, day, pos in batch
        ]
        build_postings_df(spark, rows).write.parquet(input_path, mode="append")
        query = job.start(stream_postings(spark, input_path), availableNow=True)
        query.awaitTermination()
        assert sorted(
            values(job.read(), "id", *day_offsets, "n_sightings")
        ) == reference_spells(ingested_records)
        query.explain()
        plan = capsys.readouterr().out
        assert "StateStoreSave" in plan and "InPandasWithState" not in plan


def test_hot_key_stores_one_state_interval_per_task(spark, tmp_path):
    build_postings_df(spark, [{"id": "promoted"}] * 30_000).write.parquet(
        str(tmp_path / "inbox")
    )
    job = PostingSessions(spark, tmp_path / "job")
    job.catch_up(stream_postings(spark, tmp_path / "inbox"))
    assert values(job.read(), "id", "n_sightings") == [("promoted", 30_000)]
    (state,) = (
        spark.read.load(job.checkpoint_path, "statestore", operatorId=0)
        .select("value.*")
        .collect()
    )
    assert len(state[0]) < 1_000
