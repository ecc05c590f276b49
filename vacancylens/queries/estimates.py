"""Approximate aggregations with documented error bounds."""

from pyspark.sql import DataFrame, SparkSession

from vacancylens.analytics import sketches
from vacancylens.sources.dataset import read_jobs_and_skills, read_table
from vacancylens.sources.warehouse import Warehouse


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary quantiles per country and month, with at most 1% rank error."""
    return sketches.approx_salary_quantiles(read_table(spark, data_dir, "jobs"))


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save sketches per country and week, then use them to estimate distinct posting and employer counts."""
    summaries = sketches.reach_summaries(read_table(spark, data_dir, "raw_postings"))
    return sketches.approx_distinct_reach(
        Warehouse.in_work_folder(spark, "reach").save(summaries, "reach_summaries")
    )


def approx_top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employers and agencies with roughly 1% or more of their country's raw postings."""
    return sketches.approx_top_companies(read_table(spark, data_dir, "raw_postings"))


def approx_skill_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median salary with and without each frequent skill, with at most 1% rank error."""
    return sketches.approx_skill_premium(*read_jobs_and_skills(spark, data_dir))
