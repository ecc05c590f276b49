"""Employer profiles and entity resolution for company names."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancylens.analytics.history import repost_chains
from vacancylens.analytics.reports import posting_counts
from vacancylens.analytics.skills import leading_skills
from vacancylens.functions.numbers import percent, round_to_euros
from vacancylens.functions.text import words
from vacancylens.operators.components import connected_components
from vacancylens.operators.materialize import broadcast_if_small, checkpoint
from vacancylens.operators.medians import medians
from vacancylens.operators.ordering import top_per_group

# Legal entity designators, which do not help identify a company.
LEGAL_FORMS = (
    "ltd",
    "limited",
    "plc",
    "gmbh",
    "ag",
    "bv",
    "sarl",
    "sa",
    "sas",
    "srl",
    "spa",
    "sl",
)


def company_profiles(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Profile each company.

    Includes posting and location counts, date range, junior and remote shares, median salary and top three skills.
    """
    company_jobs = jobs.filter(F.col("company").isNotNull())
    location_stats = company_jobs.groupBy("company", "country", "city").agg(
        *posting_counts(),
        F.min("created").alias("first_created"),
        F.max("created").alias("last_created"),
    )
    profiles = location_stats.groupBy("company").agg(
        F.sum("total_jobs").alias("n_postings"),
        F.count_distinct("country").alias("n_countries"),
        F.count("city").alias("n_cities"),
        F.min("first_created").alias("first_created"),
        F.max("last_created").alias("last_created"),
        percent(F.sum("n_junior"), F.sum("total_jobs")).alias("pct_junior"),
        percent(F.sum("n_remote"), F.sum("total_jobs")).alias("pct_remote"),
    )
    return (
        profiles.join(medians(company_jobs, ["company"], "salary_eur"), "company")
        .join(
            leading_skills(company_jobs, job_skills, ["company"], k=3),
            "company",
            "left",
        )
        .select(
            *profiles.columns,
            round_to_euros("median").alias("median_salary_eur"),
            F.concat_ws(",", "leading_skills").alias("top_skills"),
        )
    )


def normalize_company_name(
    company: Column | str, legal_forms: Collection[str] = LEGAL_FORMS
) -> Column:
    """Lowercase a company name and strip punctuation and legal forms: 'ACME S.p.A.' becomes 'acme'."""
    tokens = words(F.replace(company, F.lit(".")))
    return F.array_join(F.filter(tokens, lambda token: ~token.isin(*legal_forms)), " ")


def company_name_clusters(jobs: DataFrame, min_fuzzy_length: int = 10) -> DataFrame:
    """Cluster company name variants and return each name with its cluster's most frequent name and size.

    Names are linked if their normalized forms are equal, or if both forms have at least ``min_fuzzy_length`` characters
    and an edit distance of 1. Clusters are the connected components. A name with an empty form is a singleton cluster.
    """
    counts = (
        jobs.filter(F.col("company").isNotNull())
        .groupBy("company")
        .agg(F.count("*").alias("n_postings"))
    )
    # Normalized forms never contain '#', so the prefix gives each name with an empty form a unique key.
    match_key = F.coalesce(
        F.nullif(normalize_company_name("company"), F.lit("")),
        F.concat(F.lit("#"), "company"),
    )
    names = checkpoint(counts.withColumn("form", match_key))

    fuzzy_candidates = names.filter(
        ~F.col("form").startswith("#") & (F.length("form") >= min_fuzzy_length)
    )
    components = connected_components(
        _one_edit_links(fuzzy_candidates.select("form").distinct())
    )
    clustered = names.join(
        broadcast_if_small(components.toDF("form", "component")), "form", "left"
    )
    clustered = clustered.withColumn("cluster", F.coalesce("component", "form"))
    clusters = clustered.groupBy("cluster").agg(
        F.min_by("company", F.struct(-F.col("n_postings"), "company")).alias(
            "canonical_company"
        ),
        F.count("*").alias("cluster_names"),
        F.sum("n_postings").alias("cluster_postings"),
    )
    return clustered.join(broadcast_if_small(clusters), "cluster").select(
        *counts.columns, *clusters.columns[1:]
    )


def top_employers(jobs: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` employers per country by vacancy count, after deduplicating name variants and reposts."""
    name_lookup = broadcast_if_small(
        company_name_clusters(jobs).select("company", "canonical_company")
    )
    resolved_jobs = jobs.join(name_lookup, "company").withColumn(
        "company", F.col("canonical_company")
    )
    counts = (
        resolved_jobs.join(repost_chains(resolved_jobs), "id")
        .groupBy("country", "company")
        .agg(
            F.count_if(F.col("repost_no") == 0).alias("n_vacancies"),
            F.count("*").alias("n_postings"),
        )
    )
    return top_per_group(counts, ["country"], k, F.desc("n_vacancies"), "company")


def _one_edit_links(normalized_names: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` that connect all normalized names at edit distance 1, without pairwise comparison.

    Each name is expanded into patterns with a wildcard substituted or inserted at each position. Names that share a
    pattern are one edit apart, and their number is bounded by the alphabet size. Linking each to the pattern's minimum
    name is enough to connect them.
    """

    def hash_wildcard_pattern(n_replaced: int) -> Column:
        suffix = F.substr("form", F.col("offset") + 1 + n_replaced)
        return F.unhex(F.md5(F.concat(F.left("form", "offset"), F.lit("*"), suffix)))

    offsets = normalized_names.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.length("form")))
    )
    patterns = offsets.select(
        "form",
        F.explode(F.array(hash_wildcard_pattern(0), hash_wildcard_pattern(1))).alias(
            "pattern"
        ),
    )
    return patterns.select(
        F.col("form").alias("a"),
        F.min("form").over(Window.partitionBy("pattern")).alias("b"),
    )
