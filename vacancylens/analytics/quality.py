"""Checks on pages, postings and stored tables. Each reports what it finds and raises no error."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancylens.analytics.reports import posting_counts
from vacancylens.analytics.skills import top_skills
from vacancylens.functions.dates import parse_leading_iso_date, utc_day
from vacancylens.functions.fields import predicted_flag
from vacancylens.functions.numbers import (
    finite_or_null,
    percent,
    ratio,
    meets_min_percent,
    total,
)
from vacancylens.functions.text import fingerprint, names_where, null_to_empty
from vacancylens.operators.bridge import with_skills
from vacancylens.operators.cleaning import (
    dedup_sightings,
    drop_non_finite_bounds,
    drop_null_ids,
)
from vacancylens.operators.joins import with_totals
from vacancylens.operators.pages import BAD_NAME, CORRUPT, IGNORED, OK, results_as
from vacancylens.operators.tagging import extract_skills
from vacancylens.settings import MIN_SALARY_COVERAGE_PCT

CONFLICT_FIELDS = (
    "country",
    "title",
    "company",
    "created",
    "description",
    "salary_min",
    "salary_max",
    "contract_time",
)

# The API cuts descriptions to this many characters.
DESCRIPTION_LIMIT = 500


def salary_coverage(
    n_with_salary: str, n_rows: str, min_pct: float = MIN_SALARY_COVERAGE_PCT
) -> dict[str, Column]:
    """``pct_salary`` and ``passed``, which compares the unrounded share and fails without rows."""
    return {
        "pct_salary": percent(n_with_salary, n_rows),
        "passed": meets_min_percent(n_with_salary, n_rows, min_pct),
    }


def check_salary_coverage(
    jobs: DataFrame, min_pct: float = MIN_SALARY_COVERAGE_PCT
) -> DataFrame:
    """One row of ``posting_counts`` with the salaried share and whether it suffices for salary findings."""
    return jobs.agg(*posting_counts()).withColumns(
        salary_coverage("n_with_salary", "total_jobs", min_pct)
    )


def duplicate_id_check(rows: DataFrame) -> DataFrame:
    """One row: ``n_null_ids``, and ``n_duplicate_ids``, the rows beyond the first of each other id."""
    return rows.agg(
        F.count_if(F.col("id").isNull()).alias("n_null_ids"),
        (F.count("id") - F.count_distinct("id")).alias("n_duplicate_ids"),
    )


def sanity_report(
    jobs: DataFrame, job_skills: DataFrame, min_pct: float = MIN_SALARY_COVERAGE_PCT
) -> DataFrame:
    """A load in one row: volume, shares, the five commonest skills, repeated ids and the salary coverage gate."""
    entries = F.collect_list(
        F.struct("sort_pos", F.concat_ws(":", "skill", "mentions").alias("entry"))
    )
    leaders = top_skills(job_skills).agg(
        F.array_join(F.sort_array(entries)["entry"], ",").alias("top_skills")
    )
    report = check_salary_coverage(jobs, min_pct)
    for totals in (
        job_skills.agg(F.count("*").alias("n_skill_rows")),
        leaders,
        duplicate_id_check(jobs),
    ):
        report = with_totals(report, totals)
    return report.select(
        "total_jobs",
        "n_with_salary",
        "pct_salary",
        percent("n_junior", "total_jobs").alias("pct_junior"),
        percent("n_remote", "total_jobs").alias("pct_remote"),
        "n_skill_rows",
        ratio("n_skill_rows", "total_jobs", decimals=2).alias("skills_per_job"),
        "top_skills",
        "n_duplicate_ids",
        "passed",
    ).fillna(0)


def key_integrity_check(
    postings: DataFrame, jobs: DataFrame, job_skills: DataFrame
) -> DataFrame:
    """``(rule, n_violations, passed)`` for the primary and foreign keys, which Parquet tables cannot enforce."""
    has_id = F.col("job_id").isNotNull()
    per_id = job_skills.groupBy("job_id").agg(
        F.count("*").alias("n"), F.count_distinct("skill").alias("n_distinct")
    )
    bridge = per_id.join(
        jobs.select("id").distinct(), F.col("job_id") == F.col("id"), "left"
    ).agg(
        total(F.when(~has_id, F.col("n"))).alias("skills_null_job_id"),
        total(F.when(has_id & F.col("id").isNull(), F.col("n"))).alias("skills_orphan"),
        total(F.when(has_id, F.col("n") - F.col("n_distinct"))).alias(
            "skills_repeated_pair"
        ),
    )
    raw = duplicate_id_check(postings).toDF("raw_null_id", "raw_repeated_id")
    stored = duplicate_id_check(jobs).toDF("jobs_null_id", "jobs_repeated_id")
    raw, stored, bridge = (
        counts.unpivot([], None, "rule", "n_violations")
        for counts in (raw, stored, bridge)
    )
    return (
        raw.union(stored).union(bridge).withColumn("passed", F.col("n_violations") == 0)
    )


def ingest_funnel(pages: DataFrame) -> DataFrame:
    """One row that accounts for every JSON file and every record between the landing folder and the jobs table."""
    files = pages.filter(F.col("status") != IGNORED)
    records = files.select(
        "status",
        F.posexplode_outer(results_as("struct<id: string>")).alias("pos", "posting"),
    )
    opens_file = F.coalesce("pos", F.lit(0)) == 0
    counts = records.agg(
        F.count_if(opens_file).alias("n_files"),
        *[
            F.count_if(opens_file & (F.col("status") == name)).alias(f"n_{name}")
            for name in (BAD_NAME, CORRUPT, OK)
        ],
        F.count("pos").alias("n_raw_records"),
        (F.count("pos") - F.count("posting.id")).alias("n_null_ids"),
        (F.count("posting.id") - F.count_distinct("posting.id")).alias("n_duplicates"),
        (F.count("pos") - F.count_distinct("posting.id")).alias("n_removed"),
        F.count_distinct("posting.id").alias("n_jobs"),
    )
    return counts.withColumn("can_load", F.col("n_raw_records") > 0)


def duplicate_id_conflicts(
    postings: DataFrame, fields: Sequence[str] = CONFLICT_FIELDS
) -> DataFrame:
    """Each id seen more than once, with the fields on which its sightings disagree: what keeping the first discards."""
    plain = drop_non_finite_bounds(drop_null_ids(postings)).withColumn(
        "company", F.col("company.display_name")
    )
    prints = [fingerprint(name).alias(f"{name}_print") for name in fields]
    per_id = (
        dedup_sightings(plain, "id", "country", "search_query", *prints)
        .groupBy("id")
        .agg(
            F.count("*").alias("n_sightings"),
            F.count_distinct("country", "search_query").alias("n_searches"),
            names_where(
                {
                    name: F.min(f"{name}_print") != F.max(f"{name}_print")
                    for name in fields
                }
            ).alias("conflicts"),
        )
    )
    return per_id.filter(F.col("n_sightings") > 1)


def check_postings(postings: DataFrame) -> DataFrame:
    """Add ``reasons``: the rules that a raw posting breaks, joined by commas, or '' if it is sound.

    The rules name values that the load would drop, blank or accept without a word.
    """
    created = parse_leading_iso_date("created")
    low = finite_or_null("salary_min")
    high = finite_or_null("salary_max")
    rules = {
        "missing_id": null_to_empty("id") == "",
        "bad_created": F.col("created").isNotNull() & created.isNull(),
        "future_created": created > utc_day("fetched_at"),
        "bad_flag": F.col("salary_is_predicted").isNotNull()
        & predicted_flag().isNull(),
        "bad_salary": (low <= 0) | (high <= 0),
        "swapped_salary": low > high,
    }
    return postings.withColumn("reasons", names_where(rules))


def page_schema_drift(pages: DataFrame) -> DataFrame:
    """A census of the postings' keys, two levels deep, and their JSON types, with the time each first landed."""
    members = "map<string, variant>"

    def describe(entry: Column, *parent: Column) -> Column:
        field = F.concat_ws(".", *parent, entry["key"])
        return F.struct(
            field.alias("field"), _json_type(entry["value"]).alias("json_type")
        )

    def with_children(entry: Column) -> Column:
        children = F.map_entries(F.try_variant_get(entry["value"], "$", members))
        described = F.transform(children, lambda child: describe(child, entry["key"]))
        return F.array_append(F.coalesce(described, F.array()), describe(entry))

    postings = pages.select(
        "file_name", "landed_at", F.explode(results_as(members)).alias("posting")
    )
    fields = F.array_distinct(
        F.flatten(F.transform(F.map_entries("posting"), with_children))
    )
    occurrences = postings.select("file_name", "landed_at", F.inline(fields))
    return occurrences.groupBy("field", "json_type").agg(
        F.count("*").alias("n_postings"),
        F.count_distinct("file_name").alias("n_files"),
        F.min("landed_at").alias("first_landed_at"),
    )


def truncation_audit(
    jobs: DataFrame, job_skills: DataFrame, limit: int = DESCRIPTION_LIMIT
) -> DataFrame:
    """Per country, how many descriptions are 'empty', 'short', 'cut' at the limit or 'long', and their skill yield."""
    length = F.col("length")
    n_skills = F.array_size("skills")
    band = (
        F.when(length == 0, "empty")
        .when(length < limit, "short")
        .when(length == limit, "cut")
        .otherwise("long")
    )
    measured = with_skills(
        jobs.select("id", "country", F.length("description").alias("length")),
        job_skills,
    )
    country_total = F.sum(F.count("*")).over(Window.partitionBy("country"))
    return measured.groupBy("country", band.alias("band")).agg(
        F.count("*").alias("n_postings"),
        percent(F.count("*"), country_total).alias("pct_of_country"),
        F.sum(n_skills).alias("n_skill_pairs"),
        percent(F.count_if(n_skills > 0), F.count("*")).alias("pct_with_skill"),
        F.max(length).alias("max_length"),
    )


def skill_label_drift(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Per skill, the postings on which the stored bridge and a fresh tagging of the stored text agree and differ."""
    both = with_skills(
        extract_skills(jobs).select("id", F.col("skills").alias("found")), job_skills
    )
    labels = both.withColumn("skill", F.explode(F.array_union("skills", "found")))
    is_stored, is_found = (
        F.array_contains(side, F.col("skill")) for side in ("skills", "found")
    )
    return labels.groupBy("skill").agg(
        F.count_if(is_stored & is_found).alias("n_agreed"),
        F.count_if(~is_found).alias("n_only_stored"),
        F.count_if(~is_stored).alias("n_only_in_text"),
        percent(F.count_if(is_stored & is_found), F.count("*")).alias("pct_agreed"),
    )


def _json_type(value: Column) -> Column:
    """The JSON name of a variant's type."""
    kind = F.lower(F.substring_index(F.schema_of_variant(value), "<", 1))
    return F.replace(
        F.regexp_replace(kind, "^(bigint|decimal|double).*", "number"),
        F.lit("void"),
        F.lit("null"),
    )
