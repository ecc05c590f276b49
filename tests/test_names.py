"""Test normalization and fuzzy matching of company names and job titles. All companies are fictional."""

import random
import re
from collections import Counter
from datetime import date

from tests.builders import index_by_key, build_jobs_df, table, values
from vacancylens.analytics.employers import (
    LEGAL_FORMS,
    company_name_clusters,
    top_employers,
)
from vacancylens.analytics.titles import (
    canonical_job_titles,
    demand_and_pay_by_role,
    classify_titles_by_terms,
)
from vacancylens.operators.materialize import local_table
from vacancylens.operators.spelling import find_spelling_candidates
from vacancylens.schemas import TITLE_TERMS
from vacancylens.sources.dataset import read_table


def form(name):
    return " ".join(
        word
        for word in re.findall(r"[^\W_]+", name.lower().replace(".", ""))
        if word not in LEGAL_FORMS
    )


def are_names_linked(name, other):
    shorter, longer = sorted((form(name), form(other)), key=len)
    if shorter == longer or len(shorter) < 10:
        return shorter == longer != ""
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def reference_clusters(counts):
    clusters = []
    for name in counts:
        linked_clusters = [
            cluster
            for cluster in clusters
            if any(are_names_linked(name, other) for other in cluster)
        ]
        clusters = [
            cluster for cluster in clusters if cluster not in linked_clusters
        ] + [{name}.union(*linked_clusters)]
    rows = {}
    for cluster in clusters:
        canonical = min(cluster, key=lambda name: (-counts[name], name))
        rows |= {
            name: (
                name,
                counts[name],
                canonical,
                len(cluster),
                sum(map(counts.get, cluster)),
            )
            for name in cluster
        }
    return rows


def test_company_clusters_match_pairwise_comparison(spark):
    rng = random.Random(11)
    names = [
        "Acme S.p.A.",
        "ACME, Ltd",
        "acme",
        "Acmé",
        "Acne",
        "Ltd",
        "GmbH",
        "",
        "???",
        "abcdefghi",
        "abcdefghij",
    ]
    names += [
        "abcdefghijk",
        "abcdefghikj x",
        "𝐀bcdefghijk",
        "transposed ab",
        "transposed ba",
    ]
    names += ["b" * n + "a" * (24 - n) for n in range(25)]
    names += [
        "".join(rng.choices("xy", k=rng.randint(9, 12))) + rng.choice(["", " AG"])
        for _ in range(250)
    ]
    names += rng.choices(names, k=100)
    clusters_df = company_name_clusters(
        build_jobs_df(spark, [{"company": name} for name in [*names, None]])
    )
    assert index_by_key(clusters_df, "company") == reference_clusters(Counter(names))


def test_top_employers_deduplicates_name_variants_and_reposts(spark):
    postings = [
        ("Acme Ltd", "Analyst"),
        ("Acme Ltd", "Analyst"),
        ("ACME", "Analyst"),
        (None, "Analyst"),
    ]
    postings += [("Zeta", "Analyst"), ("Zeta", "Engineer"), ("Tiny", "Analyst")]
    rows = [
        {"company": company, "title": title, "created": date(2026, 1, 1)}
        for company, title in postings
    ]
    ranking_df = top_employers(build_jobs_df(spark, rows), k=2).orderBy("place")
    assert ranking_df.collect() == [
        ("it", "Zeta", 2, 2, 1),
        ("it", "Acme Ltd", 1, 3, 2),
    ]


def test_titles_in_six_languages_map_to_canonical_role_and_seniority(spark):
    expected = {
        "Sr. Data Analyst - Retail": ("data analyst", "senior"),
        "Analyste de données confirmé H/F": ("data analyst", "senior"),
        "Werkstudent Datenanalyst (m/w/d)": ("data analyst", "intern"),
        "Analista dati junior": ("data analyst", "junior"),
        "Data-analist (m/v)": ("data analyst", "mid"),
        "Prácticas: Analista de datos": ("data analyst", "intern"),
        "junior_Data Analyst": ("data analyst", "junior"),
        "Entry-level Rockstar Data Analyst II": ("data analyst", "junior"),
        "Stage - Ingénieur données": ("data engineer", "intern"),
        "Lead Data Engineer (AWS)": ("data engineer", "lead"),
        "Ingeniero de datos": ("data engineer", "mid"),
        "Astrology Analyst": ("analyst", "mid"),
        "Data Entry Clerk": ("data entry clerk", "mid"),
        "BI Analyst": ("business intelligence analyst", "mid"),
        "Business Intelligence Analyst": ("business intelligence analyst", "mid"),
        "Analista Business Intelligence": ("business intelligence analyst", "mid"),
        "Analyst - Business Intelligence": ("business intelligence analyst", "mid"),
        "Analyst, Data": ("data analyst", "mid"),
        "Datenanalystin - Marketing": ("data analyst", "mid"),
        "Lead Generation Analyst": ("lead generation analyst", "mid"),
        "Web Analyst, early-stage firm": ("web analyst", "mid"),
        "Web Analyst Manager": ("web analyst", "lead"),
        "Product Manager": ("product manager", "mid"),
        "Senior Data Manager": ("data manager", "senior"),
        "Head of Data": ("data manager", "lead"),
        "Office Dog": ("other", "mid"),
        "": ("other", "mid"),
    }
    titles = index_by_key(
        canonical_job_titles(
            build_jobs_df(spark, [{"title": title} for title in expected])
        ),
        "title",
    )
    assert {
        title: (row.role, row.seniority) for title, row in titles.items()
    } == expected


def test_role_is_independent_of_other_rows(spark):
    for n_others in (0, 6_000):
        jobs_df = build_jobs_df(
            spark, [{"title": "Risk Analyst"}] + [{"title": "Cook"}] * n_others
        )
        assert (
            index_by_key(canonical_job_titles(jobs_df), "title")["Risk Analyst"].role
            == "risk analyst"
        )


def test_built_in_translations_agree_with_curated_terms(spark, data_dir):
    jobs_df, terms_df = (
        read_table(spark, data_dir, name) for name in ("local_jobs", "title_terms")
    )
    built_in = index_by_key(canonical_job_titles(jobs_df), "title")
    curated = classify_titles_by_terms(jobs_df, terms_df).collect()
    role_aliases = {
        "bi analyst": "business intelligence analyst",
        "other analyst": "analyst",
    }
    n_matching = sum(
        row.n_postings
        for row in curated
        if built_in[row.title].role == role_aliases.get(row.role, row.role)
    )
    assert n_matching >= 0.9 * jobs_df.count()


def test_classification_prefers_term_with_highest_priority_and_most_words(spark):
    terms = [
        (1, "role", "any", "analyste", 10),
        (2, "role", "data", "Analyste données", 10),
        (3, "role", "late", "analyste", 10),
        (4, "seniority", "lead", "lead", 10),
        (5, "seniority", "unspecified", "lead generation", 20),
    ]
    expected = {
        "DONNEES, Lead Analyste": ("data", "lead"),
        "Analyste Lead Generation": ("any", "unspecified"),
        "Analystes": ("other", "unspecified"),
        None: ("other", "unspecified"),
    }
    jobs_df = build_jobs_df(spark, [{"title": title} for title in expected])
    titles_df = classify_titles_by_terms(
        jobs_df,
        table(spark, TITLE_TERMS, [dict(zip(TITLE_TERMS, term)) for term in terms]),
    )
    assert {
        title: (row.role, row.seniority)
        for title, row in index_by_key(titles_df, "title").items()
    } == expected


def test_typos_and_compound_words_match_roles_but_not_seniority(spark):
    terms = [
        (1, "role", "any", "analyst", 10),
        (2, "role", "data", "Analyste données", 20),
        (3, "role", "data", "datenanalyst", 20),
        (4, "role", "cook", "chef", 20),
        (5, "seniority", "junior", "trainee", 10),
    ]
    expected = {
        "Anayste de donneés": ("data", "unspecified"),
        "Trainee Kreditanalyst": ("any", "junior"),
        "Geodatenanalyst": ("data", "unspecified"),
        "Trainer Anaylst": ("any", "unspecified"),
        "Analyst données": ("any", "unspecified"),
        "Chief": ("other", "unspecified"),
        "x" * 50_000 + "analyst": ("any", "unspecified"),
        "???": ("other", "unspecified"),
        None: ("other", "unspecified"),
    }
    jobs_df = build_jobs_df(spark, [{"title": title} for title in expected])
    terms_df = table(
        spark, TITLE_TERMS, [dict(zip(TITLE_TERMS, term)) for term in terms]
    )
    titles_df = classify_titles_by_terms(jobs_df, terms_df, mend_spelling=True)
    assert {
        title: (row.role, row.seniority)
        for title, row in index_by_key(titles_df, "title").items()
    } == expected


def test_spelling_candidates_match_brute_force_search(spark):
    def generate_single_edits(word):
        for head, tail in ((word[:i], word[i:]) for i in range(len(word) + 1)):
            yield from (head + tail[1:], head + tail[:2][::-1] + tail[2:])
            yield from (
                head + letter + rest for letter in "abß" for rest in (tail, tail[1:])
            )

    rng = random.Random(12)
    words, dictionary = (
        [
            "".join(rng.choices("abß", k=rng.randrange(length_limit)))
            for _ in range(count)
        ]
        for count, length_limit in ((800, 10), (40, 7))
    )
    expected = {
        (word, candidate)
        for candidate in dictionary
        for word in words
        if len(candidate) >= 3
        and (word.endswith(candidate) or word in generate_single_edits(candidate))
    }
    input_dfs = [
        local_table(spark, [(word,) for word in (*word_list, None)], "word string")
        for word_list in (words, dictionary)
    ]
    assert sorted(
        map(tuple, find_spelling_candidates(*input_dfs, min_length=3).collect())
    ) == sorted(expected)


def test_demand_and_pay_by_role_counts_every_posting_once(spark):
    postings = [("Data Platform Analyst", 10), ("DATA PLATFORM ANALYST H/F", 20)]
    postings += [("Data Platform Analyst", None), ("Cook", 5)]
    report_df = demand_and_pay_by_role(
        build_jobs_df(
            spark,
            [{"title": title, "salary_eur": salary} for title, salary in postings],
        )
    )
    assert sorted(
        values(report_df, "role", "n_postings", "pct_of_postings", "median_salary_eur")
    ) == [
        ("data platform analyst", 3, 75.0, 15),
        ("other", 1, 25.0, 5),
    ]
