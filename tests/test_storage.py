"""Tests for CSV files and for catalog, partitioned and versioned tables."""

import csv
import math
import random
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.builders import (
    build_job_skills_df,
    build_jobs_and_skills_dfs,
    build_jobs_df,
    table,
    values,
)
from vacancylens.analytics.premium import skill_premium
from vacancylens.plans import exports
from vacancylens.sources import files
from vacancylens.sources.csv_files import read_csv, write_csv
from vacancylens.sources.jdbc import replace_jdbc_tables
from vacancylens.sources.partitioned import PartitionedTable
from vacancylens.sources.versioned import VersionedTable
from vacancylens.sources.warehouse import Warehouse

KEY_VALUE_COLUMNS = {"key": "string", "value": "string"}
SPARK_ERRORS = (Py4JJavaError, PySparkException)


def pairs(spark, *rows):
    return table(
        spark, KEY_VALUE_COLUMNS, [dict(zip(KEY_VALUE_COLUMNS, row)) for row in rows]
    )


def read_csv_rows(directory):
    (path,) = Path(directory).glob("*.csv")
    csv.field_size_limit(2**20)
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_csv_round_trips_arbitrary_text_with_spark_and_python_readers(spark, tmp_path):
    rng = random.Random(14)
    tokens = ['"', '""', ",", "\n", "\r", "\r\n", "\\", "\t", " ", "#"]
    tokens += ["a", "é", "🚀", "\u2028", "NULL", "\\N", "\ufeff"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(4_000)]
    rows = [*zip(texts[::2], texts[1::2]), ("long", "x" * 200_000)]
    write_csv(pairs(spark, *rows).coalesce(1), tmp_path / "out")
    assert read_csv(spark, tmp_path / "out", KEY_VALUE_COLUMNS).collect() == rows
    assert read_csv_rows(tmp_path / "out") == [
        list(KEY_VALUE_COLUMNS),
        *map(list, rows),
    ]


def test_jobs_export_uses_database_compatible_csv_dialect(spark, tmp_path):
    row = {
        "id": "007",
        "company": "",
        "created": date(2026, 1, 2),
        "salary_min": math.nan,
        "salary_eur": 0.1 + 0.2,
    }
    exports.export_jobs_flat(build_jobs_df(spark, [{"id": "earlier export"}]), tmp_path)
    exports.export_jobs_flat(
        build_jobs_df(spark, [{**row, "is_junior": True}]), tmp_path
    )
    header, record = read_csv_rows(tmp_path / "jobs_flat")
    assert header == list(exports.JOBS_FLAT)
    assert (
        ",".join(record)
        == "007,,,it,,2026-01-02,,,,0.30000000000000004,0.30000000000000004,,t,f,data analyst"
    )
    actual = values(
        exports.read_jobs_flat(spark, tmp_path),
        "id",
        "title",
        "company",
        "salary_eur",
        "is_junior",
    )
    assert actual == [("007", "", None, 0.1 + 0.2, True)]


def test_bridge_table_export_distinguishes_null_and_empty_ids(spark, tmp_path):
    bridge_rows = [(None, "sql"), ("", "git"), ("0", "")]
    exports.sink_clean_csv(
        build_jobs_df(spark, [{"id": ""}]),
        build_job_skills_df(spark, bridge_rows),
        tmp_path,
    )
    jobs_df, job_skills_df = exports.read_clean_csv(spark, tmp_path)
    assert values(jobs_df, "id") == [""] and set(
        values(job_skills_df, "job_id", "skill")
    ) == set(bridge_rows)


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("value,key\n1,2\n")
    with pytest.raises(SPARK_ERRORS, match="FAILED_READ_FILE"):
        read_csv(spark, tmp_path, KEY_VALUE_COLUMNS).collect()


def test_premium_export_writes_single_sorted_file_with_fixed_name(spark, tmp_path):
    tables = build_jobs_and_skills_dfs(
        spark,
        [
            {"salary_eur": 10, "skills": ["a"]},
            {"salary_eur": 3e7, "skills": ["z,"]},
            {"skills": ["b"]},
        ],
    )
    output_path = tmp_path / "skill_premium" / "skill_premium.csv"
    header = ",".join(exports.SKILL_PREMIUM)

    exports.export_skill_premium(skill_premium(*tables, min_postings=1), tmp_path)
    expected_lines = [
        header,
        '"z,",1,1,30000000,10,29999990',
        "a,1,1,10,30000000,-29999990",
        "b,1,0,,15000005,",
    ]
    assert output_path.read_text().splitlines() == expected_lines

    exports.export_skill_premium(skill_premium(*tables), tmp_path)
    assert output_path.read_text().splitlines() == [header]


def test_declare_tables_preserves_rows_and_replace_tables_overwrites(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "it's 100% a study")
    assert [df.count() for df in warehouse.tables()] == [0, 0]
    warehouse.replace_tables(
        *build_jobs_and_skills_dfs(spark, [{"skills": ["sql"]}] * 3)
    )
    reordered_df = build_job_skills_df(spark, [(None, "git")] * 2).select(
        "skill", "job_id"
    )
    warehouse.replace_tables(build_jobs_df(spark, [{}]), reordered_df)
    warehouse.declare_tables()
    assert (
        spark.sql(f"SELECT * FROM {warehouse.table_name('job_skills')}").collect()
        == [(None, "git")] * 2
    )

    reopened_warehouse = Warehouse(spark, tmp_path / "it's 100% a study", "found_again")
    assert [df.count() for df in reopened_warehouse.tables()] == [1, 2]


@pytest.mark.parametrize(("failing", "buckets"), [(0, None), (1, None), (1, 2)])
def test_failed_replace_preserves_both_existing_tables(
    spark, tmp_path, failing, buckets
):
    warehouse = Warehouse(spark, tmp_path, buckets=buckets)
    warehouse.replace_tables(
        *build_jobs_and_skills_dfs(spark, [{"skills": ["sql"]}] * 3)
    )
    new_dfs = build_jobs_and_skills_dfs(spark, [{"skills": ["git"]}])
    faulty_dfs = [
        df.filter(F.raise_error("disk full").isNull()) if i == failing else df
        for i, df in enumerate(new_dfs)
    ]
    with pytest.raises(SPARK_ERRORS, match="disk full"):
        warehouse.replace_tables(*faulty_dfs)
    assert [df.count() for df in warehouse.tables()] == [3, 3]
    for _ in range(2):
        warehouse.replace_tables(*new_dfs)
        assert [df.count() for df in warehouse.tables()] == [1, 1]


def test_namespace_cannot_be_reused_for_different_location(spark, tmp_path):
    Warehouse(spark, tmp_path / "first", "taken").declare_tables()
    with pytest.raises(ValueError, match="another folder"):
        Warehouse(spark, tmp_path / "second", "taken").declare_tables()


def test_jdbc_export_overwrites_tables_with_limited_connections(spark):
    # The JDBC URL and user are dummy values.
    with mock.patch.object(DataFrameWriter, "save") as mock_save:
        replace_jdbc_tables(
            {"jobs": pairs(spark)},
            "jdbc:postgresql://db.example/jobs",
            {"user": "analyst"},
        )
    expected = {
        "dbtable": "jobs",
        "mode": "overwrite",
        "user": "analyst",
        "numPartitions": 8,
    }
    assert expected.items() <= mock_save.call_args.kwargs.items()


def test_partition_values_round_trip_and_filters_prune_partitions(spark, tmp_path):
    keys = [
        "it",
        "IT",
        "it ",
        "",
        "007",
        "a/b=c%20",
        "é",
        "~6974",
        "power bi",
        "__HIVE_DEFAULT_PARTITION__",
        None,
    ]
    target = PartitionedTable(spark, tmp_path / "table", KEY_VALUE_COLUMNS, "key")
    target.replace(pairs(spark, ("replaced", "x")))
    target.replace(pairs(spark, *[(key, repr(key)) for key in keys]))
    assert dict(target.read().collect()) == {key: repr(key) for key in keys}

    # Corrupt the other partitions' files so the read succeeds only if those partitions are pruned.
    for path in (tmp_path / "table").glob("*/*.parquet"):
        if path.parent.name not in ("key=it", "key=~4954"):
            path.write_bytes(b"broken")
    assert sorted(
        values(target.read().filter(F.col("key").isin("it", "IT")), "value")
    ) == ["'IT'", "'it'"]


def test_merges_match_reference_dict_across_snapshots(spark, tmp_path):
    rng, expected = random.Random(15), []
    target = VersionedTable(spark, tmp_path, KEY_VALUE_COLUMNS, ["key"])
    for version in range(6):
        *upsert_keys, delete_key = rng.sample(["a", "b", "c", "", None], 3)
        target.merge(
            pairs(spark, *[(key, str(version)) for key in upsert_keys]),
            deletes=pairs(spark, (delete_key, None)),
        )
        if version == 3:
            target.compact()
        merged = {
            **(expected[-1] if expected else {}),
            **dict.fromkeys(upsert_keys, str(version)),
        }
        expected.append(
            {key: value for key, value in merged.items() if key != delete_key}
        )

    for version, rows in enumerate(expected):
        assert sorted(
            map(tuple, target.read(before=version + 1).collect()), key=str
        ) == sorted(rows.items(), key=str)
    commit_types = [path.name.partition("-")[2] for path in sorted(tmp_path.iterdir())]
    assert commit_types == [
        "snapshot",
        "changes",
        "changes",
        "changes",
        "snapshot",
        "changes",
        "changes",
    ]
    with pytest.raises(ValueError, match="not after"):
        target.merge(pairs(spark), version=5)


def test_interrupted_merge_preserves_existing_rows_and_can_be_retried(spark, tmp_path):
    target = VersionedTable(spark, tmp_path, KEY_VALUE_COLUMNS, ["key"])
    target.replace(pairs(spark, ("a", "old")))
    with mock.patch.object(
        files, "touch", side_effect=OSError("stopped")
    ), pytest.raises(OSError):
        target.merge(pairs(spark, ("a", "lost"), ("b", "lost")))
    assert target.read().collect() == [("a", "old")]
    target.merge(pairs(spark, ("a", "new")))
    assert target.read().collect() == [("a", "new")]


def session_without_checkpoint_folder(master, configured_dir):
    session = mock.Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = configured_dir
    return session


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.get_shared_folder(session_without_checkpoint_folder(master, None))
    session = session_without_checkpoint_folder(master, "hdfs:///shared")
    files.get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
