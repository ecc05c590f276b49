"""Test that the streaming overview matches the batch result without a Python call per id."""

import random

from tests.builders import build_postings_df, values
from vacancylens.analytics.reports import country_overview
from vacancylens.operators.cleaning import clean_jobs
from vacancylens.streaming.job import stream_postings
from vacancylens.streaming.winners import CountryOverview


def test_overview_is_correct_after_each_batch_without_python_state(
    spark, tmp_path, capsys
):
    rng = random.Random(1)
    column_options = {
        "id": [None, "", *map(str, range(40))],
        "file_name": ["p2", "p10", "é", "～", "🚀"],
        "country": ["it", "fr", "de"],
        "title": ["Junior", "Remote", None],
        "salary_max": [None, 30_000],
    }
    records = [
        {
            "pos": pos,
            **{name: rng.choice(options) for name, options in column_options.items()},
        }
        for pos in range(200)
    ]
    job = CountryOverview(spark, tmp_path / "job")
    input_path = str(tmp_path / "inbox")
    ingested_records = []
    for _ in range(3):
        batch = rng.choices(records, k=90)
        ingested_records += batch
        build_postings_df(spark, batch).write.parquet(input_path, mode="append")
        query = job.start(stream_postings(spark, input_path), availableNow=True)
        query.awaitTermination()
        actual_df = job.read()
        expected_df = country_overview(
            clean_jobs(build_postings_df(spark, ingested_records))
        )
        assert sorted(actual_df.collect()) == sorted(
            values(expected_df, *actual_df.columns)
        )
        query.explain()
        plan = capsys.readouterr().out
        assert "StateStoreSave" in plan and "InPandasWithState" not in plan
