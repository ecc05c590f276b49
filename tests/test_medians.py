"""Test that bucketed medians and ranks match the results of fully sorting each group."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tests.builders import index_by_key, table
from vacancylens.operators.medians import (
    medians,
    pooled_medians,
    pooled_middle_values,
    value_counts,
    value_ranks,
)

COLUMNS = {"cell": "string", "x": "double"}
MEMBERS = {"cell": "string", "group": "string", "sign": "int"}


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    return {
        "one": [5.0],
        "middle in two distant bands": [1.0, 2.0, 1e9, 2e9],
        "all equal": [7.0] * 10,
        "one band": [50_000 + rng.random() for _ in range(200)],
        "around zero": [-3.0, -0.001, -0.0, 0.0, 0.001, 2.0, -1e300],
        "wide": [rng.choice([-1, 1, 1]) * rng.lognormvariate(8, 4) for _ in range(501)],
        "mostly missing": [None, math.nan, math.inf, -math.inf, 10.0, 11.0],
        "all missing": [None, math.nan],
        None: [3.0, 1.0, 2.0],
    }


@pytest.fixture
def rows(spark, groups, many_partitions):
    return table(
        spark,
        COLUMNS,
        [{"cell": name, "x": x} for name, xs in groups.items() for x in xs],
    )


def finite_values(xs):
    return [x for x in xs if x is not None and math.isfinite(x)]


def reference_stats(xs):
    return (
        len(xs),
        len(finite_values(xs)),
        statistics.median(finite_values(xs)) if finite_values(xs) else None,
    )


def test_medians(rows, groups):
    actual = {
        name: row[1:]
        for name, row in index_by_key(medians(rows, ["cell"], "x"), "cell").items()
    }
    assert actual == {name: reference_stats(xs) for name, xs in groups.items()}


def test_value_ranks(rows, groups):
    actual = index_by_key(value_ranks(rows, ["cell"], "x"), "cell", "value")
    assert {key: row[2:] for key, row in actual.items()} == {
        (name, x): (
            xs.count(x),
            sum(other <= x for other in finite_values(xs)),
            len(finite_values(xs)),
        )
        for name, xs in groups.items()
        for x in finite_values(xs)
    }


def test_pooled_groups_add_and_subtract_cells(spark, groups, many_partitions):
    cells = {
        "whole": groups["wide"],
        "top": sorted(groups["wide"])[200:],
        "other": groups["mostly missing"],
    }
    input_df = table(
        spark,
        COLUMNS,
        [{"cell": name, "x": x} for name, xs in cells.items() for x in xs],
    )
    group_specs = {
        "sum": [("top", 1), ("other", 1)],
        "rest": [("whole", 1), ("top", -1)],
        "none": [("top", 1), ("top", -1)],
    }
    members = [
        {"group": name, "cell": cell, "sign": sign}
        for name, spec in group_specs.items()
        for cell, sign in spec
    ]
    actual_df = pooled_medians(
        value_counts(input_df, ["cell"], "x"), table(spark, MEMBERS, members), ["group"]
    )
    assert {
        name: row[1:] for name, row in index_by_key(actual_df, "group").items()
    } == {
        "sum": reference_stats(cells["top"] + cells["other"]),
        "rest": reference_stats(sorted(groups["wide"])[:200]),
    }


def test_sorts_only_small_fraction_of_large_group(spark):
    salaries_df = spark.range(100_000).select(
        F.lit("gb").alias("cell"), (20_000 + F.col("id") * 0.7).alias("x")
    )
    members_df = table(spark, MEMBERS, [{"cell": "gb", "group": "gb", "sign": 1}])
    assert (
        pooled_middle_values(
            value_counts(salaries_df, ["cell"], "x"), members_df, ["group"]
        ).count()
        < 1_500
    )
