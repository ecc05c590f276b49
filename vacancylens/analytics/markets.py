"""Job market comparisons by country and location."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancylens.analytics.reports import posting_counts
from vacancylens.analytics.skills import leading_skills
from vacancylens.functions import fields
from vacancylens.functions.numbers import percent, round_to_euros
from vacancylens.functions.text import strip
from vacancylens.operators.bridge import flag_tagged
from vacancylens.operators.cleaning import dedup_keep_first
from vacancylens.operators.materialize import broadcast_if_small, checkpoint
from vacancylens.operators.medians import medians, pooled_medians, value_counts
from vacancylens.operators.ordering import top_per_group

DASHBOARD_FILTERS = ("country", "contract_time", "is_junior", "is_remote")

# Location levels, indexed by path depth. Any level below a town is treated as a district.
PLACE_LEVELS = ("unknown", "country", "region", "town", "district")


def country_vs_overall(jobs: DataFrame) -> DataFrame:
    """Return each country's share of postings, with its junior and remote rates alongside the overall rates."""

    def grand_total(count_col: str) -> Column:
        return F.sum(count_col).over(Window.partitionBy())

    return (
        jobs.groupBy("country")
        .agg(*posting_counts())
        .select(
            "country",
            "total_jobs",
            percent("total_jobs", grand_total("total_jobs")).alias("pct_of_all"),
            percent("n_junior", "total_jobs").alias("pct_junior"),
            percent(grand_total("n_junior"), grand_total("total_jobs")).alias(
                "pct_junior_overall"
            ),
            percent("n_remote", "total_jobs").alias("pct_remote"),
            percent(grand_total("n_remote"), grand_total("total_jobs")).alias(
                "pct_remote_overall"
            ),
        )
    )


def predicted_salary_share(jobs: DataFrame) -> DataFrame:
    """Return the share of each country's postings whose salary is API-estimated rather than employer-stated."""
    counts = jobs.groupBy("country").agg(
        F.count("*").alias("total_jobs"),
        F.count_if("salary_is_predicted").alias("n_predicted"),
    )
    return counts.withColumn("pct_predicted", percent("n_predicted", "total_jobs"))


def junior_city_ranking(
    jobs: DataFrame, job_skills: DataFrame, k: int = 10
) -> DataFrame:
    """Return each country's top ``k`` cities by junior posting count, with their median salary and top skill."""
    keys = ["country", "city"]
    junior_jobs = jobs.filter(F.col("is_junior") & F.col("city").isNotNull())
    counts = junior_jobs.groupBy(*keys).agg(F.count("*").alias("n"))
    top_cities = top_per_group(counts, ["country"], k, F.desc("n"), "city").drop("n")
    top_city_jobs = junior_jobs.join(broadcast_if_small(top_cities), keys)
    city_medians = medians(top_city_jobs, [*keys, "place"], "salary_eur")
    return city_medians.join(
        leading_skills(top_city_jobs, job_skills, keys, k=1), keys, "left"
    ).select(
        *keys,
        F.col("place").alias("city_rank"),
        F.col("n_rows").alias("n_junior"),
        F.col("n_values").alias("n_with_salary"),
        round_to_euros("median").alias("median_salary_eur"),
        F.get("leading_skills", 0).alias("top_skill"),
    )


def area_rollup(postings: DataFrame) -> DataFrame:
    """Count postings at every level of the location hierarchy, with each location's share of its parent."""
    places = checkpoint(_count_postings_by_place(postings))
    parent = F.when(F.col("depth") > 0, F.slice("place", 1, F.col("depth") - 1))
    parents = places.select(
        "country",
        F.col("place").alias("parent"),
        F.col("n_postings").alias("n_in_parent"),
    )
    return (
        places.withColumn("parent", parent)
        .join(parents, ["country", "parent"], "left")
        .select(
            "country",
            "depth",
            F.array_join("place", " > ").alias("area_path"),
            "n_postings",
            "n_ending_here",
            percent("n_postings", "n_in_parent").alias("pct_of_parent"),
        )
    )


def resolve_posting_places(jobs: DataFrame, postings: DataFrame) -> DataFrame:
    """Resolve each job's ``place_level``, ``region`` and ``town`` by looking up its city in the location hierarchy.

    The stored city may actually be a district, region or country. Among the country's ``n_candidates`` locations with
    that name, the one with the most postings is chosen. Ties are broken by lowest depth, then by path. Unmatched
    cities get the level 'unknown'.
    """
    places = _count_postings_by_place(postings).filter(F.col("depth") > 0)
    sort_key = F.struct(
        -F.col("n_postings"), "depth", F.array_join("place", " > "), "place"
    )
    lookup = places.groupBy("country", F.element_at("place", -1).alias("name")).agg(
        F.min_by("place", sort_key).alias("place"), F.count("*").alias("n_candidates")
    )
    depth = F.least(
        F.coalesce(F.array_size("place"), F.lit(0)), F.lit(len(PLACE_LEVELS) - 1)
    )
    return (
        jobs.withColumn("name", strip("city"))
        .join(broadcast_if_small(lookup), ["country", "name"], "left")
        .select(
            "id",
            "country",
            "city",
            F.get(F.lit(list(PLACE_LEVELS)), depth).alias("place_level"),
            F.get("place", 1).alias("region"),
            F.get("place", 2).alias("town"),
            F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"),
        )
    )


def dashboard_cube(
    jobs: DataFrame,
    job_skills: DataFrame,
    dimensions: Sequence[str] = DASHBOARD_FILTERS,
) -> DataFrame:
    """Compute demand, company and salary metrics for every grouping set of ``dimensions``, labeled by ``grouped_by``.

    Spark's ``cube`` would shuffle each distinct salary and company once per grouping set. Instead, postings are
    pre-aggregated into cells at the finest grain, which are expanded into their groups only after the large shuffles.
    """
    cell = F.struct(*dimensions).alias("cell")
    cell_counts = (
        flag_tagged(jobs, job_skills)
        .groupBy(cell)
        .agg(F.count_if("has_skill").alias("n"))
    )
    members = checkpoint(
        cell_counts.withColumn(
            "group", F.explode(_cube_groups(F.col("cell"), dimensions))
        ).select(
            "cell",
            "group",
            F.sum("n").over(Window.partitionBy("group")).alias("n_with_skill"),
            F.lit(1).alias("sign"),
        )
    )
    group_medians = pooled_medians(
        value_counts(jobs, [cell], "salary_eur"), members, ["group", "n_with_skill"]
    )
    return group_medians.join(
        _companies_per_group(jobs.select("company", cell), members), "group"
    ).select(
        "group.*",
        F.col("n_rows").alias("total_jobs"),
        "n_companies",
        "n_with_skill",
        F.col("n_values").alias("n_with_salary"),
        round_to_euros("median").alias("median_salary_eur"),
    )


def _count_postings_by_place(postings: DataFrame) -> DataFrame:
    """Count postings per location path prefix (``place``), both in total and where the prefix is the full path."""
    paths = dedup_keep_first(postings, ["country", "location"]).groupBy(
        "country", fields.area_path().alias("path")
    )
    levels = paths.count().withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.array_size("path")))
    )
    return levels.groupBy(
        "country", "depth", F.slice("path", 1, "depth").alias("place")
    ).agg(
        F.sum("count").alias("n_postings"),
        F.sum(
            F.when(F.col("depth") == F.array_size("path"), F.col("count")).otherwise(0)
        ).alias("n_ending_here"),
    )


def _companies_per_group(postings: DataFrame, members: DataFrame) -> DataFrame:
    """Count distinct companies per group, collapsing those with the same set of cells into one weighted row."""
    company_cells = postings.groupBy("company").agg(
        F.sort_array(F.collect_set("cell")).alias("cells")
    )
    cell_sets = company_cells.groupBy("cells").agg(
        F.min("company").alias("company"), F.count("company").alias("n")
    )
    joined = cell_sets.withColumn("cell", F.explode("cells")).join(members, "cell")
    return (
        joined.select("group", "company", "n")
        .distinct()
        .groupBy("group")
        .agg(F.sum("n").alias("n_companies"))
    )


def _cube_groups(cell: Column, dimensions: Sequence[str]) -> Column:
    """Return the cell's group key for each subset of ``dimensions``, with the excluded dimensions set to null."""
    grouping_sets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]

    def build_group_key(subset: Column) -> Column:
        values = [
            F.when(F.find_in_set(F.lit(name), subset) > 0, cell[name]).alias(name)
            for name in dimensions
        ]
        return F.struct(subset.alias("grouped_by"), *values)

    return F.transform(
        F.lit([",".join(subset) or "all" for subset in grouping_sets]), build_group_key
    )
