"""Tests for the physical plan properties that let queries scale to large and skewed tables."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from vacancylens.analytics import premium
from vacancylens.operators.bridge import join_skills_jobs, with_skills
from vacancylens.operators.materialize import broadcast_if_small, collect_bounded
from vacancylens.queries.catalog import all_queries
from vacancylens.sources.dataset import read_jobs_and_skills
from vacancylens.sources.warehouse import Warehouse

pytestmark = pytest.mark.usefixtures("many_partitions")

SLOW_OPERATORS = "CartesianProduct|NestedLoop|Python|InPandas|InArrow"


@pytest.fixture
def executed_plan(capsys, configure):
    """Provide a function that executes a DataFrame and returns its final adaptive (AQE) plan."""
    configure(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "500",
        }
    )

    def execute_and_explain(df):
        df.collect()
        capsys.readouterr()
        df.explain()
        return re.split(
            r"^\+- == Initial Plan ==", capsys.readouterr().out, flags=re.MULTILINE
        )[0]

    return execute_and_explain


@pytest.fixture
def plan_of(spark, data_dir, executed_plan):
    return lambda name: executed_plan(all_queries()[name].run(spark, data_dir))


def test_single_country_report_pushes_down_filter_and_prunes_columns(plan_of):
    plan = plan_of("top_companies")
    assert (
        "EqualTo(country,it)" in plan
        and "ReadSchema: struct<company:string,country:string>" in plan
    )
    assert "TakeOrderedAndProject" in plan


def test_cleaning_shuffles_once_with_map_side_deduplication(plan_of):
    plan = plan_of("clean_jobs")
    assert plan.count("Exchange") == 1 and "partial_min_by" in plan


def test_cleaning_shuffles_flat_rows_before_regex_matching(plan_of):
    post_shuffle, pre_shuffle = plan_of("clean_jobs").split("Exchange")
    assert "fetched_at" not in pre_shuffle and "location" not in post_shuffle
    assert "(?iu)" in post_shuffle and "(?iu)" not in pre_shuffle


def test_skill_extraction_evaluates_regex_once(plan_of):
    assert plan_of("extract_skills").count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    "name", ["explode_page_results", "page_audit", "ingest_funnel", "page_schema_drift"]
)
def test_each_page_is_parsed_once(plan_of, name):
    assert plan_of(name).count("parseJson") == 1


@pytest.mark.parametrize("name", ["salary_medians", "junior_discount", "pivot_country"])
def test_medians_scan_once_without_buffering_groups_in_memory(plan_of, name):
    plan = plan_of(name)
    assert (
        plan.count("FileScan") == 1
        and "percentile" not in plan
        and "collect_" not in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "skill_premium",
        "dashboard_cube",
        "search_overlap",
        "reprice_at_dated_rates",
        "tag_with_term_table",
        "local_title_roles",
        "collection_drift_check",
        "resolve_posting_places",
    ],
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(plan_of, name):
    assert not re.search(SLOW_OPERATORS, plan_of(name))


def test_kpi_totals_use_one_scan_and_one_shuffle(plan_of):
    plan = plan_of("kpi_totals")
    assert plan.count("FileScan") == plan.count("Exchange") == 1


def test_kpi_medians_push_down_country_filter(plan_of):
    assert "In(country, [FR,Fr,GB,Gb,fR,fr,gB,gb])" in plan_of("kpi_country_medians")


def test_skill_premium_scans_and_shuffles_bridge_table_once(plan_of, executed_plan):
    with mock.patch.object(
        premium, "checkpoint", wraps=premium.checkpoint
    ) as checkpoint_spy:
        plan = plan_of("skill_premium") + "".join(
            executed_plan(*call.args) for call in checkpoint_spy.call_args_list
        )
    assert (
        plan.count("FileScan parquet [job_id")
        == plan.count("Exchange hashpartitioning(job_id")
        == 1
    )


def test_redeclared_bucketed_tables_join_without_shuffle(
    spark, data_dir, tmp_path, executed_plan
):
    sample_dfs = read_jobs_and_skills(spark, data_dir)
    Warehouse(spark, tmp_path, buckets=5).replace_tables(*sample_dfs)
    joined_df = with_skills(
        *Warehouse(spark, tmp_path, "declared_later").tables()
    ).select("id", "skills")
    assert "Exchange" not in executed_plan(joined_df)
    assert sorted(joined_df.collect()) == sorted(
        with_skills(*sample_dfs).select("id", "skills").collect()
    )
    with pytest.raises(ValueError, match="have 5 buckets"):
        Warehouse(spark, tmp_path, buckets=7).declare_tables()


@pytest.fixture
def skewed_bridge(spark, configure):
    """Build a bridge table where about half the rows share a job_id, and lower the skew thresholds to test scale."""
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    job_id = F.when(F.rand(seed=1) < 0.5, 0).otherwise(F.col("id")).alias("job_id")
    return spark.range(0, 40_000, numPartitions=8).select(
        job_id, F.md5(F.col("id").cast("string")).alias("skill")
    )


def test_hot_key_in_bridge_table_triggers_skew_join(
    spark, skewed_bridge, executed_plan
):
    jobs_df = spark.range(40_000).select(
        (F.col("id") + 0).alias("id"), F.lit("gb").alias("country")
    )
    assert "skew=true" in executed_plan(join_skills_jobs(skewed_bridge, jobs_df))


def test_small_lookup_is_broadcast_and_large_lookup_uses_skew_join(
    skewed_bridge, executed_plan
):
    lookup_df = skewed_bridge.groupBy("job_id").count()
    assert "BroadcastHashJoin" in executed_plan(
        skewed_bridge.join(broadcast_if_small(lookup_df), "job_id")
    )
    assert "skew=true" in executed_plan(
        skewed_bridge.join(broadcast_if_small(lookup_df, max_bytes=1_000), "job_id")
    )


@pytest.mark.parametrize(
    "value, row_bytes",
    [
        ("cast(null AS string)", 24),
        ("repeat('é', 50)", 124),
        ("named_struct('a.b', array('xy', null))", 50),
        ("map('key', array(1, 2))", 75),
    ],
)
def test_broadcast_size_estimate_includes_nulls_and_nested_values(
    spark, executed_plan, value, row_bytes
):
    lookup_df = spark.range(10, numPartitions=1).withColumn("value", F.expr(value))
    for max_bytes, is_broadcast in (
        (10 * row_bytes, True),
        (10 * row_bytes - 1, False),
    ):
        plan = executed_plan(
            spark.range(20).join(broadcast_if_small(lookup_df, max_bytes), "id")
        )
        assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")
