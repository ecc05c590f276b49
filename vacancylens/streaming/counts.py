"""Exact streaming counts. Deduplication state uses the full key of each counted record, which avoids hot keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylens.analytics.quality import salary_coverage
from vacancylens.functions.dates import parse_leading_iso_date, utc_day, week_start
from vacancylens.functions.fields import salary_mid
from vacancylens.operators.cleaning import drop_null_ids
from vacancylens.operators.tagging import extract_skills, unnest_skills
from vacancylens.settings import MIN_SALARY_COVERAGE_PCT
from vacancylens.streaming.job import LiveTable


class WeeklySkillDemand(LiveTable):
    """Distinct posting counts per country, publication week and skill. Skills are extracted from every sighting."""

    columns = {
        "country": "string",
        "week_start": "date",
        "skill": "string",
        "n_postings": "bigint",
    }
    key = ("country", "week_start", "skill")

    def updates(self, postings: DataFrame) -> DataFrame:
        weekly = drop_null_ids(postings).withColumn(
            "week_start", week_start(parse_leading_iso_date("created"))
        )
        tagged = extract_skills(weekly.filter(F.col("week_start").isNotNull()))
        mentions = unnest_skills(tagged, "id", "country", "week_start").dropDuplicates()
        return mentions.groupBy(*self.key).agg(F.count("*").alias("n_postings"))


class DailyCoverageMetrics(LiveTable):
    """Page, sighting and null id counts, plus salary coverage, per country and UTC fetch date."""

    columns = {
        "country": "string",
        "fetch_day": "date",
        **dict.fromkeys(
            ("n_pages", "n_sightings", "n_null_ids", "n_with_salary"), "bigint"
        ),
        "pct_salary": "double",
        "passed": "boolean",
    }
    key = ("country", "fetch_day")

    def __init__(
        self, spark: SparkSession, folder: str, min_pct: float = MIN_SALARY_COVERAGE_PCT
    ):
        super().__init__(spark, folder)
        self.min_pct = min_pct

    def updates(self, postings: DataFrame) -> DataFrame:
        # Explode each row into a sighting row and a page row (null pos), so both counts share one deduplication state.
        deduplicated = postings.select(
            "country",
            utc_day("fetched_at").alias("fetch_day"),
            "file_name",
            F.explode(F.array("pos", F.lit(None))).alias("pos"),
            F.col("id").isNull().alias("lacks_id"),
            salary_mid().isNotNull().alias("has_salary"),
        ).dropDuplicates([*self.key, "file_name", "pos"])
        is_sighting = F.col("pos").isNotNull()
        counts = deduplicated.groupBy(*self.key).agg(
            F.count_if(~is_sighting).alias("n_pages"),
            F.count_if(is_sighting).alias("n_sightings"),
            F.count_if(is_sighting & F.col("lacks_id")).alias("n_null_ids"),
            F.count_if(is_sighting & F.col("has_salary")).alias("n_with_salary"),
        )
        return counts.withColumns(
            salary_coverage("n_with_salary", "n_sightings", self.min_pct)
        )
