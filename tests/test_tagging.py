"""Tests for extracting skill labels from posting text."""

import random

from tests.builders import build_jobs_df, table, values
from vacancylens.functions.vocabulary import SKILL_PATTERNS, SKILL_SPELLINGS
from vacancylens.operators.tagging import extract_skills, job_skills_long
from vacancylens.operators.term_table import tag_with_term_table
from vacancylens.schemas import SKILL_TERMS


def labels(spark, texts, **kwargs):
    return values(
        extract_skills(
            build_jobs_df(spark, [{"description": text} for text in texts]), **kwargs
        ),
        "skills",
    )


def test_every_label_matches_its_name_case_insensitively(spark):
    names = [*SKILL_SPELLINGS, *SKILL_PATTERNS]
    assert len(names) == 25
    assert labels(spark, [f"({name.upper()})" for name in names]) == [
        [name] for name in names
    ]


def test_matches_spelling_variants_and_rejects_near_misses(spark):
    expected = {
        "MySQL and T-SQL, PostgreSQL": ["sql"],
        "sql,python/Excel": ["excel", "python", "sql"],
        "PowerBI": ["power bi"],
        "power-point, Big\u00a0Query": ["bigquery", "powerpoint"],
        "power big query": ["bigquery"],
        "NoSQL PySpark GitHub excellent QlikView sql_server éxcel sasé aws3": [],
        "power  bi, power - bi, google-sheets": [],
        "word " * 20_000 + "numpy": ["numpy"],
    }
    assert labels(spark, expected) == list(expected.values())


def test_r_label_requires_uppercase_and_disambiguating_context(spark):
    matches = [
        "R programming",
        "R\t\u00a0shiny",
        "(R)",
        "C/R",
        "John R. Smith",
        "(R&D)",
        "R , x",
        "füR.",
    ]
    non_matches = [
        "R Programming",
        "R studios",
        "our R&D team",
        "HR, finance",
        "use R daily",
        "r, x",
        "éR stats",
        "/Rx",
    ]
    assert labels(spark, matches + non_matches) == [["r"]] * len(matches) + [[]] * len(
        non_matches
    )


def test_match_can_span_title_and_description(spark):
    jobs = build_jobs_df(
        spark,
        [{"title": "Wind Power", "description": "BI team"}, {"title": "no skill"}],
    )
    assert values(job_skills_long(jobs), "job_id", "skill") == [("0", "power bi")]


def test_custom_labels_can_overlap(spark):
    spellings = {
        "sql": ["sql"],
        "mssql": ["sql server"],
        "admin": ["server admin"],
        "c": ["c"],
        "cpp": ["c++"],
    }
    actual = labels(
        spark,
        ["SQL Server admin", "sql servers, C++"],
        spellings=spellings,
        patterns={},
    )
    assert actual == [["admin", "mssql", "sql"], ["c", "cpp", "sql"]]


def test_term_table_tagging_matches_brute_force_search(spark, many_partitions):
    rng = random.Random(4)
    alphabet = [
        "a",
        "B",
        "é",
        "É",
        "Σ",
        "1",
        "_",
        " ",
        " ",
        "+",
        ".",
        "\\E",
        "(",
        "\t",
        "$",
    ]

    def random_phrase(max_symbols):
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_symbols)))

    def contains_term(text, term, match_case):
        text, term = (
            (f" {text} ", term.strip(" "))
            if match_case
            else (f" {text} ".lower(), term.strip(" ").lower())
        )
        starts = [
            start for start in range(len(text)) if term and text.startswith(term, start)
        ]
        return any(
            not any(c.isalnum() or c == "_" for c in (text[s - 1], text[s + len(term)]))
            for s in starts
        )

    texts = [random_phrase(25) for _ in range(150)]
    terms = [
        (n, f"skill {n % 40}", random_phrase(3), rng.choice([True, False, None]))
        for n in range(120)
    ]
    expected = {}
    for job_id, text in enumerate(texts):
        for _, skill, term, match_case in terms:
            if contains_term(text, term, match_case):
                expected[str(job_id), skill] = expected.get((str(job_id), skill), 0) + 1

    term_table = table(
        spark, SKILL_TERMS, [dict(zip(SKILL_TERMS, term)) for term in terms]
    )
    tagged = tag_with_term_table(
        build_jobs_df(spark, [{"description": text} for text in texts]), term_table
    )
    assert len(expected) > 100
    assert {(job_id, skill): n for job_id, skill, n in tagged.collect()} == expected
