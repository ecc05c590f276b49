"""SQL fragments shared across queries."""

from vacancylens.functions.vocabulary import JUNIOR_TERMS, REMOTE_TERMS, SKILL_SPELLINGS
from vacancylens.schemas import JOBS


def pct(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded half up to one decimal place."""
    return f"((2000 * ({numerator}) + ({denominator})) // nullif(2 * ({denominator}), 0) / 10)"


def finite_or_null(amount: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({amount}) THEN {amount} END)"


def round_to_euros(amount: str) -> str:
    """Return SQL that rounds an amount to whole euros."""
    return f"round(({amount})::DECIMAL(38, 6))::BIGINT"


def position(order_by: str) -> str:
    """Return SQL for the row number column ``sort_pos``."""
    return f"(row_number() OVER (ORDER BY {order_by}))::INTEGER AS sort_pos"


def strip_whitespace(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def contains_word(text: str, *patterns: str, any_case: bool = True) -> str:
    """Return a SQL predicate that tests the text for a whole-word match of any pattern."""
    alternation = f"(?{'i' if any_case else ''}:{'|'.join(patterns)})"
    return f"regexp_matches({text}, '(^|{NON_WORD_PATTERN}){alternation}($|{NON_WORD_PATTERN})')"


WHITESPACE_PATTERN = r"[\s\pZ\x0b\x85]"
NON_WORD_PATTERN = r"[^\pL\pN_]"
SALARY = finite_or_null("salary_eur")
MEDIAN_EUR = round_to_euros(f"median({SALARY})")
JOB_COLUMNS = ", ".join(JOBS)

DISTINCT_RAW_POSTINGS = "(SELECT DISTINCT ON (file_name, pos) * FROM raw_postings)"
JOB_SKILL_PAIRS = "(SELECT jobs.*, skill FROM (SELECT DISTINCT * FROM job_skills) JOIN jobs ON id = job_id)"
HAS_SKILL = "EXISTS (FROM job_skills WHERE job_id = id)"


def deduplicate_postings(postings: str = "raw_postings") -> str:
    """Return a subquery that keeps the first row per non-null id, ordered by file name and position."""
    row_number = "row_number() OVER (PARTITION BY id ORDER BY file_name, pos)"
    return f"(FROM {postings} WHERE id IS NOT NULL QUALIFY {row_number} = 1)"


def clean_postings(postings: str) -> str:
    """Return a subquery that flattens and cleans postings into the jobs schema, plus ``file_name`` and ``pos``."""
    return f"""(
    SELECT *,
        coalesce((salary_min + salary_max) / 2, salary_min, salary_max) AS salary_mid,
        salary_mid * CASE country WHEN 'gb' THEN 1.17 ELSE 1 END::DOUBLE AS salary_eur,
        {contains_word("title", *JUNIOR_TERMS)} AS is_junior,
        {contains_word("title || ' ' || description", *REMOTE_TERMS)} AS is_remote
    FROM (
        SELECT file_name, pos, id, coalesce(title, '') AS title, company.display_name AS company, country,
            coalesce(nullif({strip_whitespace("location.area[-1]")}, ''), nullif({strip_whitespace("location.display_name")}, ''))
                AS city,
            try_cast(regexp_extract(trim(created, ' '), '^([0-9]{{4}}-[0-9][0-9]-[0-9][0-9])($|T| )', 1) AS DATE)
                AS created,
            coalesce(description, '') AS description,
            {finite_or_null("salary_min")} AS salary_min,
            {finite_or_null("salary_max")} AS salary_max,
            CASE
                WHEN regexp_full_match(salary_is_predicted, ' *[+-]?[0-9]+ *') THEN salary_is_predicted::DOUBLE <> 0
                WHEN lower(trim(salary_is_predicted, ' ')) IN ('true', 'false') THEN trim(salary_is_predicted)::BOOLEAN
            END AS salary_is_predicted,
            contract_time, redirect_url AS url, search_query
        FROM {postings}))"""


def labelled(jobs: str) -> str:
    """Return a subquery with one row per job and built-in ``skill`` mentioned in its title or description."""
    text = "title || ' ' || description"
    predicates = {
        label: contains_word(
            text,
            *[
                spelling.replace("~", f"(-|{WHITESPACE_PATTERN})?")
                for spelling in spellings
            ],
        )
        for label, spellings in SKILL_SPELLINGS.items()
    }
    predicates["r"] = " OR ".join(
        [
            contains_word(
                text,
                f"R{WHITESPACE_PATTERN}+(programming|language|studio|stats|shiny)",
                any_case=False,
            ),
            f"regexp_matches({text}, '(^|[^a-zA-Z])R{WHITESPACE_PATTERN}?[,/).]|[,/(]R($|[^a-zA-Z])')",
        ]
    )
    cases = ", ".join(
        f"CASE WHEN {predicate} THEN '{label}' END"
        for label, predicate in predicates.items()
    )
    return f"(FROM (SELECT *, unnest([{cases}]) AS skill FROM {jobs}) WHERE skill IS NOT NULL)"


CLEANED_JOBS = clean_postings(deduplicate_postings())
