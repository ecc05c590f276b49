"""Sort positions, run numbers and connected components are correct regardless of partition boundaries."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import table, values
from vacancylens.operators.components import connected_components
from vacancylens.operators.ordering import (
    find_hot_keys,
    assign_range_slices,
    with_sort_position_distributed,
    number_runs,
    repartition_by_slice,
    top_per_group,
    top_rows,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_sort_position_is_global_across_partitions(spark):
    rng = random.Random(2)
    rows = [
        {"name": f"city {n}", "size": rng.choice([1, 1, 1, 2, 9])} for n in range(300)
    ]
    ranked_df = with_sort_position_distributed(
        table(spark, {"name": "string", "size": "int"}, rows), F.desc("size"), "name"
    )
    sorted_rows = sorted(rows, key=lambda row: (-row["size"], row["name"]))
    assert sorted(values(ranked_df, "sort_pos", "name")) == [
        (n, row["name"]) for n, row in enumerate(sorted_rows, 1)
    ]


def test_top_n_does_not_exceed_limit_on_ties(spark):
    df = table(
        spark,
        {"group": "int", "name": "string"},
        [{"group": g, "name": x} for g in (1, 2) for x in "cab"],
    )
    assert values(top_rows(df, 2, "group", "name"), "name", "sort_pos") == [
        ("a", 1),
        ("b", 2),
    ]
    assert sorted(values(top_per_group(df, ["group"], 1, "name"), "group", "name")) == [
        (1, "a"),
        (2, "a"),
    ]


def test_hot_key_is_spread_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    df = spark.range(4_000).selectExpr("id", "if(id < 3000, 'hot', string(id)) AS key")
    assert find_hot_keys(df, "key") == ["hot"]
    row_number = F.row_number().over(Window.partitionBy("slice", "key").orderBy("id"))
    ranked_df = repartition_by_slice(assign_range_slices(df, "key", "id")).withColumn(
        "place", row_number
    )
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in values(ranked_df, F.spark_partition_id(), "place")
    )
    assert max(partition_sizes.values()) < 1_000


@pytest.mark.parametrize(
    "hot", [[], ["hot"], ["a", "hot", "m", "warm", "z"]], ids=["none", "one", "all"]
)
@pytest.mark.parametrize("chance_of_change", [0, 0.01, 0.5])
def test_run_numbers_are_independent_of_hot_key_slicing(spark, chance_of_change, hot):
    rng, rows, value = random.Random(3), [], None
    for key, size in {"a": 3, "hot": 500, "m": 1, "warm": 150, "z": 2}.items():
        for time in range(size):
            value = (
                rng.choice([None, "", "x"])
                if rng.random() < chance_of_change
                else value
            )
            rows.append({"key": key, "time": time, "value": value})
    expected = [
        (key, row["time"], run_no)
        for key, key_rows in groupby(rows, lambda row: row["key"])
        for run_no, (_, run) in enumerate(
            groupby(key_rows, lambda row: row["value"]), start=1
        )
        for row in run
    ]
    input_df = table(
        spark,
        {"key": "string", "time": "int", "value": "string"},
        rng.sample(rows, len(rows)),
    )
    assert (
        sorted(
            values(
                number_runs(input_df, "key", ["time"], ["value"], hot),
                "key",
                "time",
                "run_no",
            )
        )
        == expected
    )


def test_connected_components_handles_chain_star_and_pair(spark):
    chain = list(range(200))
    leaves = list(range(1001, 1100))
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, 1000) for leaf in leaves],
        (5000, 5001),
        (5001, 5000),
        (7000, 7000),
    ]
    edges_df = table(
        spark, {"a": "int", "b": "int"}, [{"a": a, "b": b} for a, b in edges]
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    )
    assert sorted(values(components_df, "nodes")) == [
        chain,
        [1000, *leaves],
        [5000, 5001],
    ]
