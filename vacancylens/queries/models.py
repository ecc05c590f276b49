"""Model queries. Predictive models save their predictions, and save and log their holdout metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from vacancylens.models import adverts, pay, segments, suggestions, weights
from vacancylens.models.linear import FIT_COLUMNS
from vacancylens.operators.materialize import repartition_small_scan
from vacancylens.sources.dataset import read_jobs_and_skills, read_table
from vacancylens.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def salary_coverage_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights for postings with a salary to correct for uneven salary coverage."""
    return weights.salary_coverage_weights(read_table(spark, data_dir, "jobs"))


def adjusted_skill_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each skill's effect on salary, controlling for country, seniority, remote work and other skills."""
    return pay.adjusted_skill_premium(*read_jobs_and_skills(spark, data_dir))


def predict_missing_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a salary for every posting using a model trained on employer-stated salaries."""
    jobs, job_skills = read_jobs_and_skills(spark, data_dir)
    warehouse = Warehouse.in_work_folder(spark, "salary-model")
    predictions = warehouse.save(
        pay.predict_missing_salaries(jobs, job_skills), "predictions"
    )
    _store_and_log_quality(pay.salary_model_error(jobs, predictions), warehouse)
    return predictions.drop(*FIT_COLUMNS)


def predict_contract_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every posting as full-time or part-time, inferring missing values from its text."""
    jobs = repartition_small_scan(read_table(spark, data_dir, "jobs"))
    warehouse = Warehouse.in_work_folder(spark, "contract-model")
    predictions = warehouse.save(adverts.predict_contract_time(jobs), "predictions")
    _store_and_log_quality(adverts.contract_model_quality(predictions), warehouse)
    return predictions.drop(*FIT_COLUMNS)


def detect_untitled_juniors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely entry-level postings whose titles contain no junior keywords."""
    jobs = repartition_small_scan(read_table(spark, data_dir, "jobs"))
    warehouse = Warehouse.in_work_folder(spark, "junior-model")
    predictions = warehouse.save(adverts.detect_untitled_juniors(jobs), "predictions")
    _store_and_log_quality(adverts.junior_model_quality(predictions), warehouse)
    return predictions.drop(*FIT_COLUMNS)


def suggest_cut_off_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the three skills most likely missing from each tagged posting due to description truncation."""
    warehouse = Warehouse.in_work_folder(spark, "skill-model")
    jobs, job_skills = read_jobs_and_skills(spark, data_dir)
    predictions = warehouse.save(
        suggestions.suggest_missing_skills(jobs, job_skills), "predictions"
    )
    _store_and_log_quality(suggestions.suggestion_hit_rates(predictions), warehouse)
    return predictions.drop("baseline")


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the tagged postings into six segments by skill and save a profile of each segment."""
    segmented = segments.market_segments(*read_jobs_and_skills(spark, data_dir))
    Warehouse.in_work_folder(spark, "segments").save(
        segments.segment_profiles(segmented), "segment_profiles"
    )
    return segmented.select("id", "n_skills", "segment", "squared_distance")


def _store_and_log_quality(metrics_df: DataFrame, warehouse: Warehouse) -> None:
    metrics = warehouse.save(metrics_df, "quality").first().asDict()
    logger.info(
        "held-out quality, stored in %s: %s", warehouse.path("quality"), metrics
    )
