"""A small edge-case dataset with many ties, hot keys, missing values and strings that are hard to serialize.

All postings, companies and malformed pages are synthetic.
"""

import math
import random
from datetime import date, timedelta

import pyarrow.parquet as pq

from tests.builders import NOON, build_page_body, table
from vacancylens.schemas import POSTING_FIELDS, TABLES

COUNTRIES = ["gb"] * 5 + ["it"] * 4 + ["fr", "fr", "IT", "it ", "", "a/b=c", "007"]
TITLES = [
    "Data Analyst",
    "Junior Data Analyst",
    "JUNIOR_analyst",
    "Entry-level BI",
    "",
    ' "Lead", analyst\n(m/w/d) ',
    "back\\slash\\",
    "Stagista\r\n🚀",
    "#1 Power",
    "Internship\t",
]
TEXTS = [
    "",
    "SQL and Power-BI, fully remote",
    "BI tools: python/R, NoSQL",
    "TÉLÉTRAVAIL; Big\u00a0Query; C++",
    "x" * 500,
    "excel " * 100,
    "Éxcel, sql_server, (R) and .NET",
    "home  office, Google Sheets, english",
]
COMPANIES = ["Big Agency Ltd"] * 4 + [
    "big agency",
    "Zeta",
    "Ähre",
    "",
    " Acme, Inc. ",
    None,
]
CITIES = ["Roma", "Roma", "roma", "Milano", "Évry", "", None]
AMOUNTS = [
    None,
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -250.0,
    0.5,
    30_000.0,
    30_000.0,
    30_001.0,
    4e6,
]
SKILLS = ["sql"] * 4 + [
    "excel",
    "excel",
    "power bi",
    "english",
    "SQL",
    'a,"b"',
    "",
    "c++/c#",
]
CONTRACTS = ["full_time", "full_time", "part_time", "", None]
TIMES = [
    "2026-05-03T23:30:00-05:00",
    "2026-05-04",
    " 2026-05-05 10:00 ",
    "2026-04-26T00:00:00Z",
    "2026-02-30",
    "2026-5-4",
    "2026-05-04x",
    "04/05/2026",
    "",
    None,
]
FLAGS = ["0", "0", "0", "1", " 2 ", "-0", "TRUE", "false", "1.0", "yes", "", None]
AREAS = [
    None,
    [],
    ["Italia"],
    ["Italia", "Lazio", " Roma\t"],
    ["Italia", "Lazio", "Roma", "EUR"],
    ["Italia", " ", "Roma"],
    ["Italia", None],
    ["Italia", "Umbria", "\u00a0Roma"],
    [None, "Lazio"],
]
PHRASES = ["Data Analyst", "data  analyst!", "BI analyst P3", "Analyste données", "???"]
TERMS = [
    ("sql", "SQL", True),
    ("sql", "sql", None),
    ("sql", " sql ", False),
    ("cpp", "C++", False),
    ("cpp", "++", False),
    ("dotnet", ".net", False),
    ("r", "(R)", True),
    ("r", "r", True),
    ("bi", "Power BI", False),
    ("bi", "bi", False),
    ("office", "home  office", False),
    ("office", "ÉXCEL", False),
    ("launch", "🚀", True),
    ("none", " ", False),
    ("none", None, None),
]
LOCAL_TITLES = [None, "Analyste de DONNÉES", "donne\u0301es,\u00a0Analyste junior", "?"]
TITLE_TERMS = [
    ("role", "data", " analyste données ", 20),
    ("role", "data", "Data Analyst", 20),
    ("role", "any", "analyst", 20),
    ("role", "twin", "ANALYST", 20),
    ("role", "none", None, 99),
    ("role", "none", " - ", 99),
    ("seniority", "junior", "júnior", 40),
    ("seniority", "junior", "entry level", 40),
    ("seniority", "lead", "lead", 10),
]


def write_dataset(spark, output_dir, rows_by_table):
    """Write every table as Parquet and return the directory path. Tables not provided are written empty."""
    for name, columns in TABLES.items():
        pq.write_table(
            table(spark, columns, rows_by_table.get(name, [])).toArrow(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed=7):
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    ids = ["", "007", "7", " 7", *map(str, range(100, 700))]
    return {
        "jobs": [_random_job(rng, posting_id) for posting_id in ids],
        "job_skills": [
            {
                "job_id": rng.choice([*ids[:450], *[None, "orphan", "7"] * 20]),
                "skill": rng.choice(SKILLS),
            }
            for _ in range(1200)
        ],
        "raw_postings": _random_sightings(
            rng, [None, *ids[:40], *map(str, range(900, 960))]
        ),
        "raw_pages": _random_pages(rng, [None, *ids[:200]]),
        "search_phrases": [
            {"phrase_id": 9 - n, "phrase": phrase} for n, phrase in enumerate(PHRASES)
        ],
        "skill_terms": [
            dict(zip(TABLES["skill_terms"], (n, *term))) for n, term in enumerate(TERMS)
        ],
        "fx_rates": [
            {
                "rate_id": n,
                "country": rng.choice(["gb", "gb", "IT"]),
                "rate_date": date(2026, 1, 10) + timedelta(5 * rng.randrange(12)),
                "eur_rate": rng.choice(
                    [None, math.nan, 0.0, -1.0, 1.1, 1.15, 1.2, 1.25]
                ),
            }
            for n in range(40)
        ],
        "local_jobs": [
            {
                "posting_id": n,
                "title": rng.choice([*TITLES, *LOCAL_TITLES]),
                "country": "fr",
                "salary_eur": _random_amount(rng),
            }
            for n in range(100)
        ],
        "title_terms": [
            dict(zip(TABLES["title_terms"], (n, *term)))
            for n, term in enumerate(TITLE_TERMS)
        ],
    }


def _random_amount(rng):
    return (
        rng.choice(AMOUNTS) if rng.random() < 0.5 else rng.randrange(20_000, 90_000) / 2
    )


def _random_job(rng, posting_id):
    salary = _random_amount(rng)
    posting = {
        "title": rng.choice(TITLES),
        "company": rng.choice(COMPANIES),
        "country": rng.choice(COUNTRIES),
        "city": rng.choice(CITIES),
        "description": rng.choice(TEXTS),
    }
    if rng.random() < 1 / 3:
        posting = {
            "title": TITLES[0],
            "company": COMPANIES[0],
            "country": "gb",
            "city": None,
            "description": TEXTS[1],
        }
    day_offset = rng.choice([*range(20), 49, 80, 80, 80, 111, *range(160, 170)])
    return {
        "id": posting_id,
        **posting,
        "created": (
            date(2026, 1, 1) + timedelta(day_offset) if rng.random() < 0.9 else None
        ),
        "salary_min": _random_amount(rng),
        "salary_max": _random_amount(rng),
        "salary_is_predicted": rng.choice([True, False, False, None]),
        "contract_time": rng.choice(CONTRACTS),
        "url": rng.choice([None, f"https://jobs.example/{posting_id}"]),
        "search_query": rng.choice(["data analyst", ""]),
        "salary_mid": salary,
        "salary_eur": salary,
        "is_junior": rng.random() < 0.3,
        "is_remote": rng.random() < 0.2,
    }


def _random_posting(rng, ids):
    location = {
        "area": rng.choice(AREAS),
        "display_name": rng.choice([" Torino ", "\t", None]),
    }
    return {
        "id": "7" if rng.random() < 1 / 3 else rng.choice(ids),
        "title": rng.choice([*TITLES, None]),
        "company": rng.choice([{"display_name": rng.choice(COMPANIES)}] * 5 + [None]),
        "location": rng.choice([location] * 5 + [None]),
        "created": rng.choice(TIMES),
        "description": rng.choice([*TEXTS, None]),
        "salary_min": _random_amount(rng),
        "salary_max": _random_amount(rng),
        "salary_is_predicted": rng.choice(FLAGS),
        "contract_time": rng.choice(CONTRACTS),
        "redirect_url": f"https://jobs.example/{rng.randrange(99)}",
    }


def _random_sightings(rng, ids):
    rows = []
    fixed_fields = {
        "title": None,
        "salary_min": math.nan,
        "salary_max": 60_000.0,
        "contract_time": "",
    }
    for country in ("gb", "it"):
        for query in ("data analyst", "bi analyst", "Data analyst", "analyste"):
            for page in (1, 2, 10):
                page_metadata = {
                    "file_name": f"{country}_{query.replace(' ', '_')}_p{page}.json",
                    "country": country,
                    "search_query": query,
                    "fetched_at": NOON
                    + timedelta(hours=rng.choice([0, 11, 12, 180, 349, 900])),
                }
                for pos in range(20):
                    rows.append(
                        {
                            **page_metadata,
                            "pos": pos,
                            **_random_posting(rng, ids),
                            **(fixed_fields if pos < 12 else {}),
                        }
                    )
    rows += rng.sample(rows, 60)
    return rng.sample(rows, len(rows))


def _random_pages(rng, ids):
    def random_results(size):
        postings = [_random_posting(rng, ids) for _ in range(size)]
        for posting in postings:
            posting["salary_min"] = rng.choice(
                [None, 30000, 41000.25, "52000", True, -1]
            )
            posting["salary_max"] = rng.choice([None, 45000, [1]])
            posting["salary_is_predicted"] = rng.choice([*FLAGS, 0, 1, True])
            posting["location"] = rng.choice(
                [posting["location"]] * 4 + ["Roma", {"area": "Roma"}]
            )
            posting["extra"] = rng.choice([{"tag": {"deep": 1}}, [1], None])
            del posting[rng.choice(list(POSTING_FIELDS))]
        return postings

    bodies = {
        "it_data_analyst_p1.json": build_page_body(random_results(50), count=120),
        "it_data_analyst_p3.json": build_page_body(random_results(20), count=121),
        "it_data_analyst_p10.json": build_page_body(random_results(3), count="many"),
        "gb_data_analyst_p1.json": build_page_body(random_results(50))[:900],
        "gb_data_analyst_p2.json": build_page_body(random_results(51), count=7.5),
        "fr_bi_analyst_p3_p2.json": build_page_body(
            [*random_results(5), 7, None, "text", []]
        ),
        "de_data_analyst_p1.json": "",
        "de_data_analyst_p2.json": "[]",
        "nl_data_analyst_p4.json": build_page_body(None, count=0),
        "es_data_analyst_p1.json": build_page_body({"id": "1"}),
        "es_other_p99999999999.json": "{}",
        "GB_data_analyst_p1.json": build_page_body(random_results(2)),
        "it_data_analyst_p2.json.tmp": build_page_body(random_results(2)),
    }
    return [
        {"file_name": name, "landed_at": NOON - timedelta(minutes=n), "body": body}
        for n, (name, body) in enumerate(bodies.items())
    ]
