"""Streaming jobs match the batch results despite late data, duplicates, restarts and crashes."""

import os
import re
from datetime import date, timedelta
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    NOON,
    build_jobs_df,
    build_page_body,
    build_postings_df,
    values,
    write_pages,
)
from vacancylens.operators.cleaning import clean_jobs
from vacancylens.sources.versioned import VersionedTable
from vacancylens.streaming.alerts import SalaryAlerts
from vacancylens.streaming.counts import DailyCoverageMetrics, WeeklySkillDemand
from vacancylens.streaming.ingest import PageIngest
from vacancylens.streaming.job import stream_postings
from vacancylens.streaming.spells import PostingSessions
from vacancylens.streaming.winners import CleanJobs, CountryOverview


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to the streaming source and runs a job over all available input."""
    source_dir = str(tmp_path / "inbox")

    def append_and_process(job, *rows):
        if rows:
            build_postings_df(spark, rows).write.parquet(source_dir, mode="append")
        job.catch_up(stream_postings(spark, source_dir))

    return append_and_process


def seen(page, **fields):
    return {"file_name": f"page {page}", "pos": 0, "id": "1", **fields}


def crash_after(target, method_name):
    """Patch a method to raise after it completes, simulating a job crash at that point."""
    original = getattr(target, method_name)

    def call_then_raise(*args, **kwargs):
        original(*args, **kwargs)
        raise OSError("the job died")

    return mock.patch.object(target, method_name, call_then_raise)


def test_late_record_with_earlier_sort_key_replaces_stored_row(
    spark, tmp_path, deliver
):
    job = CleanJobs(spark, tmp_path / "job")
    batches = [
        [seen(2, title="Junior", contract_time="part_time"), seen(2, pos=1, id=None)],
        [seen(10, title="winner"), seen(3, id="")],
        [seen(4, title="too late in the order"), seen(10, title="winner")],
    ]
    for batch in batches:
        deliver(job, *batch)
    expected_df = clean_jobs(build_postings_df(spark, sum(batches, [])))
    assert sorted(job.read().drop("file_name", "pos").collect()) == sorted(
        expected_df.collect()
    )
    assert sorted(
        values(job.table.read_with_versions(), "file_name", "written_by")
    ) == [("page 10", 1), ("page 3", 1)]


@pytest.mark.parametrize(
    "step", ["next_version", "replace"], ids=["before the commit", "after the commit"]
)
def test_overview_applies_retraction_exactly_once_after_crash(
    spark, tmp_path, deliver, step
):
    job = CountryOverview(spark, tmp_path / "job")
    deliver(job, seen(5, country="fr", title="Junior"), seen(6, id="2", salary_max=0))
    assert sorted(job.read().collect()) == [
        ("fr", 1, 100.0, 0.0, 0.0),
        ("it", 1, 0.0, 0.0, 100.0),
    ]

    with crash_after(job.table, step), pytest.raises(StreamingQueryException):
        deliver(job, seen(1, title="Remote"))
    restarted_job = CountryOverview(spark, tmp_path / "job")
    deliver(restarted_job)
    assert restarted_job.read().collect() == [("it", 2, 0.0, 50.0, 50.0)]


@pytest.mark.parametrize("kind", [CleanJobs, CountryOverview, PostingSessions])
def test_micro_batch_writes_only_changed_rows_without_scanning_stored_ids(
    spark, tmp_path, deliver, kind
):
    job = kind(spark, tmp_path / "job")
    deliver(job, *[seen(1, pos=i, id=str(i)) for i in range(30)])
    with mock.patch.object(
        VersionedTable, "_scan", autospec=True, side_effect=VersionedTable._scan
    ) as scan_spy:
        deliver(job, seen(2, id="new"), seen(1, id="0"))
    assert not any("id" in call.args[0].columns for call in scan_spy.call_args_list)
    assert [
        spark.read.parquet(str(path)).count()
        for path in tmp_path.glob("job/*/0000000001-*")
    ] == [1]


def test_weekly_demand_updates_past_weeks_and_counts_distinct_ids_per_group(
    spark, tmp_path, deliver
):
    job = WeeklySkillDemand(spark, tmp_path / "job")
    deliver(
        job,
        seen(1, title="SQL", created="2026-05-10T23:59:00Z"),
        seen(2, id="2", title="SQL", created="n/a"),
    )
    deliver(
        job,
        seen(3, title="SQL, Git", created="2026-05-04"),
        seen(4, title="SQL", created="2025-01-01"),
    )
    assert sorted(values(job.read(), "week_start", "skill", "n_postings")) == [
        (date(2024, 12, 30), "sql", 1),
        (date(2026, 5, 4), "git", 1),
        (date(2026, 5, 4), "sql", 1),
    ]


def test_coverage_metrics_deduplicate_pages_and_records_across_batches(
    spark, tmp_path, deliver
):
    job = DailyCoverageMetrics(spark, tmp_path / "job")
    deliver(
        job,
        *[
            seen(1, pos=pos, salary_min=0 if pos == 0 else float("nan"))
            for pos in range(5)
        ],
    )
    assert job.read().collect() == [("it", NOON.date(), 1, 5, 0, 1, 20.0, True)]
    deliver(job, seen(1, salary_min=0), seen(1, pos=5, id=None))
    assert job.read().collect() == [("it", NOON.date(), 1, 6, 1, 1, 16.7, False)]


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, tmp_path, deliver
):
    deliver(DailyCoverageMetrics(spark, tmp_path / "job"), seen(1))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job/checkpoint/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_record_merges_two_sessions_exactly_once_after_crash(
    spark, tmp_path, deliver
):
    def build_record(hours, microseconds=0):
        return seen(
            hours, fetched_at=NOON + timedelta(hours=hours, microseconds=microseconds)
        )

    def read_sessions():
        hour_offsets = [
            ((F.unix_seconds(col) - NOON.timestamp()) / 3600).alias(col)
            for col in ("first_seen", "last_seen")
        ]
        return sorted(values(job.read(), *hour_offsets, "n_sightings"))

    job = PostingSessions(spark, tmp_path / "job")
    deliver(job, build_record(0), build_record(336), build_record(504, microseconds=1))
    assert read_sessions() == [(0, 0, 1), (336, 336, 1), (504, 504, 1)]

    with crash_after(job, "apply"), pytest.raises(StreamingQueryException):
        deliver(job, build_record(168), build_record(0))
    deliver(job, build_record(168), build_record(-5))
    assert read_sessions() == [(-5, 336, 4), (504, 504, 1)]


def test_salary_alert_fires_once_per_distinct_offer(spark, tmp_path, deliver):
    def build_offer(page, salary_min, **fields):
        return seen(
            page, **{"salary_min": salary_min, "salary_is_predicted": "0", **fields}
        )

    def create_job():
        return SalaryAlerts(
            spark,
            tmp_path / "job",
            build_jobs_df(spark, [{"id": "known", "salary_eur": 100}]),
        )

    non_alerting_offers = [build_offer(2, 149.9), build_offer(3, 900, id="known")]
    non_alerting_offers += [
        build_offer(4, 900, salary_is_predicted=None),
        build_offer(5, 900, country="fr"),
    ]
    deliver(create_job(), build_offer(1, 150), *non_alerting_offers)
    deliver(
        create_job(), build_offer(6, 150, salary_max=float("inf")), build_offer(7, 160)
    )
    assert sorted(create_job().read().collect()) == [
        ("1", "it", 150, None, 150, 100),
        ("1", "it", 160, None, 160, 100),
    ]


def test_alerts_do_not_shuffle_stored_ids(spark, tmp_path, many_partitions, capsys):
    build_postings_df(
        spark, [seen(1, salary_min=900, salary_is_predicted="0")]
    ).write.parquet(str(tmp_path / "inbox"))
    job = SalaryAlerts(
        spark, tmp_path / "job", build_jobs_df(spark, [{"salary_eur": 100}])
    )
    query = job.start(stream_postings(spark, tmp_path / "inbox"), availableNow=True)
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and not re.search(
        r"Exchange.*\n(.*(Filter|ColumnarToRow).*\n)*.*known_ids", plan
    )


def test_ingest_tolerates_unusual_file_names_and_records_all_skipped_files(
    spark, tmp_path
):
    misnamed_pages = {f"it_a_p1 12:{minute}.json": "{}" for minute in range(25)}
    write_pages(
        tmp_path / "pages" / "monday",
        {"it_a:b_p1.json": build_page_body([{"id": "1"}])},
    )
    job = PageIngest(
        spark, tmp_path / "job", write_pages(tmp_path / "pages", misnamed_pages)
    )
    job.run()
    assert values(job.read(), "file_name", "search_query", "id") == [
        ("it_a:b_p1.json", "a:b", "1")
    ]
    assert dict(
        spark.read.parquet(str(tmp_path / "job/skipped_files")).collect()
    ) == dict.fromkeys(misnamed_pages, "bad_name")


def test_each_page_is_ingested_once_regardless_of_modification_time(spark, tmp_path):
    def ingest(bodies):
        job = PageIngest(
            spark, tmp_path / "job", write_pages(tmp_path / "pages", bodies)
        )
        job.run()
        return job

    assert ingest({}).read().isEmpty()
    # The truncated page is synthetic test data.
    ingest(
        {
            "it_a_p2.json": build_page_body([{"id": "1"}, {}]),
            "it_a_p3.json": '{"resu',
            "it_a_p4.json": "",
            "a.json": "{}",
        }
    )
    write_pages(
        tmp_path / "pages", {"it_a b[1]_p10.json": build_page_body([{"id": "1"}])}
    )
    os.utime(tmp_path / "pages" / "it_a b[1]_p10.json", (1e9, 1e9))
    ingest({"it_a_p2.json": build_page_body([{"id": "written again"}])})
    job = ingest({})
    assert values(job.read().orderBy("file_name", "pos"), "file_name", "id") == [
        ("it_a b[1]_p10.json", "1"),
        ("it_a_p2.json", "1"),
        ("it_a_p2.json", None),
    ]
    assert dict(job.skipped_files().collect()) == {
        "it_a_p3.json": "corrupt",
        "it_a_p4.json": "corrupt",
        "a.json": "bad_name",
    }


def test_ingested_pages_feed_downstream_streaming_job(spark, tmp_path):
    ingest_job = PageIngest(spark, tmp_path / "ingest", tmp_path / "pages")
    coverage_job = DailyCoverageMetrics(spark, tmp_path / "gate")
    for bodies in (
        {"it_a_p1.json": build_page_body([{"id": "1"}]), "it_a_p2.json": "[]"},
        {"it_a_p3.json": build_page_body([{}])},
    ):
        write_pages(tmp_path / "pages", bodies)
        for name in bodies:
            os.utime(tmp_path / "pages" / name, (NOON.timestamp(), NOON.timestamp()))
        ingest_job.run()
        coverage_job.catch_up(stream_postings(spark, ingest_job.table_path))
    assert coverage_job.read().collect() == [
        ("it", NOON.date(), 2, 2, 1, 0, 0.0, False)
    ]
