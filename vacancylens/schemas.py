"""Explicit schemas for the input tables, so reads avoid the extra scan that schema inference requires."""

from collections.abc import Iterable, Mapping

RAW_PAGES = {"file_name": "string", "landed_at": "timestamp", "body": "string"}

# Fields of a posting in the API response.
POSTING_FIELDS = {
    "id": "string",
    "title": "string",
    "company": "struct<display_name: string>",
    "location": "struct<area: array<string>, display_name: string>",
    "created": "string",
    "description": "string",
    "salary_min": "double",
    "salary_max": "double",
    "salary_is_predicted": "string",
    "contract_time": "string",
    "redirect_url": "string",
}

# Each occurrence of a posting is keyed by its page file and its position on that page.
RAW_POSTING_KEY = {"file_name": "string", "pos": "int"}

RAW_POSTINGS = {
    **RAW_POSTING_KEY,
    "country": "string",
    "search_query": "string",
    "fetched_at": "timestamp",
    **POSTING_FIELDS,
}

JOBS = {
    "id": "string",
    "title": "string",
    "company": "string",
    "country": "string",
    "city": "string",
    "created": "date",
    "description": "string",
    "salary_min": "double",
    "salary_max": "double",
    "salary_is_predicted": "boolean",
    "contract_time": "string",
    "url": "string",
    "search_query": "string",
    "salary_mid": "double",
    "salary_eur": "double",
    "is_junior": "boolean",
    "is_remote": "boolean",
}

JOB_SKILLS = {"job_id": "string", "skill": "string"}
SEARCH_PHRASES = {"phrase_id": "bigint", "phrase": "string"}
SKILL_TERMS = {
    "term_id": "bigint",
    "skill": "string",
    "term": "string",
    "match_case": "boolean",
}
FX_RATES = {
    "rate_id": "bigint",
    "country": "string",
    "rate_date": "date",
    "eur_rate": "double",
}
LOCAL_JOBS = {
    "posting_id": "bigint",
    "title": "string",
    "country": "string",
    "salary_eur": "double",
}
TITLE_TERMS = {
    "term_id": "bigint",
    "kind": "string",
    "label": "string",
    "term": "string",
    "priority": "int",
}

TABLES = {
    "raw_pages": RAW_PAGES,
    "raw_postings": RAW_POSTINGS,
    "jobs": JOBS,
    "job_skills": JOB_SKILLS,
    "search_phrases": SEARCH_PHRASES,
    "skill_terms": SKILL_TERMS,
    "fx_rates": FX_RATES,
    "local_jobs": LOCAL_JOBS,
    "title_terms": TITLE_TERMS,
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def select_fields(columns: Mapping[str, str], names: Iterable[str]) -> dict[str, str]:
    """Return the named columns with their types, in the order of ``names``."""
    return {name: columns[name] for name in names}
