"""Builders for small test DataFrames. Each row is a dict of the relevant fields; the rest get neutral defaults."""

import json
from datetime import UTC, datetime

from vacancylens import schemas
from vacancylens.operators.materialize import local_table

NOON = datetime(2026, 5, 4, 12, tzinfo=UTC)


def table(spark, columns, rows):
    """Build a DataFrame with the given columns from dicts, filling missing fields with null."""
    assert all(row.keys() <= columns.keys() for row in rows)
    return local_table(
        spark,
        [[row.get(name) for name in columns] for row in rows],
        schemas.to_ddl(columns),
    )


def build_job_rows(rows):
    """Fill in defaults for job rows. Ids are sequential from '0', and salary_mid defaults to salary_eur."""
    defaults = {
        "title": "",
        "country": "it",
        "description": "",
        "search_query": "data analyst",
        "is_junior": False,
        "is_remote": False,
    }
    return [
        {"id": str(n), **defaults, "salary_mid": row.get("salary_eur"), **row}
        for n, row in enumerate(rows)
    ]


def build_jobs_df(spark, rows):
    """Build the jobs DataFrame from partial rows."""
    return table(spark, schemas.JOBS, build_job_rows(rows))


def build_job_skills_df(spark, pairs):
    """Build the job_skills bridge table from ``(job_id, skill)`` pairs."""
    return local_table(spark, list(pairs), schemas.to_ddl(schemas.JOB_SKILLS))


def build_jobs_and_skills_dfs(spark, rows):
    """Build the jobs and job_skills DataFrames from job rows with an optional ``skills`` field."""
    rows = build_job_rows(rows)
    pairs = [(row["id"], skill) for row in rows for skill in row.pop("skills", ())]
    return build_jobs_df(spark, rows), build_job_skills_df(spark, pairs)


def build_postings_df(spark, rows):
    """Build the raw_postings DataFrame. Rows default to consecutive positions on a single page."""
    defaults = {
        "file_name": "it_data_analyst_p1.json",
        "country": "it",
        "search_query": "data analyst",
    }
    posting_rows = [
        {**defaults, "pos": pos, "fetched_at": NOON, **row}
        for pos, row in enumerate(rows)
    ]
    return table(spark, schemas.RAW_POSTINGS, posting_rows)


def build_page_body(results, **fields):
    """Serialize a page of results as JSON."""
    return json.dumps({**fields, "results": results}, indent=2, ensure_ascii=False)


def build_pages_df(spark, bodies):
    """Build the raw_pages DataFrame from a mapping of file name to body."""
    rows = [
        {"file_name": name, "landed_at": NOON, "body": body}
        for name, body in bodies.items()
    ]
    return table(spark, schemas.RAW_PAGES, rows)


def write_pages(output_dir, bodies):
    """Write page files from a mapping of file name to body, and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, body in bodies.items():
        (output_dir / name).write_bytes(
            body if isinstance(body, bytes) else body.encode()
        )
    return str(output_dir)


def values(df, *columns):
    """Collect one column as a list, or several as a list of tuples, preserving row order."""
    rows = df.select(*columns).collect()
    return (
        [row[0] for row in rows] if len(columns) == 1 else [tuple(row) for row in rows]
    )


def index_by_key(df, *key_columns):
    """Collect rows into a dict indexed by the key columns, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[name] for name in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key
