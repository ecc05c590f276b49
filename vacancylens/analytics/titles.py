"""Canonical roles and seniority levels from free-text titles in English, French, German, Italian, Dutch and Spanish.

Each title is classified independently of the other postings, using either the built-in vocabulary in
``functions.job_words`` or a user-maintained table of terms.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylens.functions.job_words import (
    FIELDS,
    JOB_NOUNS,
    LEADER_NOUNS,
    LEVELS,
    MISLEADING_PHRASES,
)
from vacancylens.functions.numbers import percent, round_to_euros
from vacancylens.functions.text import null_to_empty, unaccented_words
from vacancylens.operators.joins import with_totals
from vacancylens.operators.materialize import broadcast_if_small, checkpoint
from vacancylens.operators.medians import medians
from vacancylens.operators.spelling import find_spelling_candidates

_CANONICAL_WORDS = {
    spelling: word
    for word, spellings in (
        FIELDS
        | JOB_NOUNS
        | LEADER_NOUNS
        | LEVELS
        | dict.fromkeys(MISLEADING_PHRASES, ())
    ).items()
    for spelling in (word, *spellings)
}


def canonical_job_titles(jobs: DataFrame) -> DataFrame:
    """Return ``(title, role, seniority, n_postings)`` for each distinct title.

    The role is the title's first job noun, qualified by the nearest field before it or else the first one after it.
    'Manager' and 'head' are used as the noun only if there is no other; otherwise they indicate 'lead' seniority. The
    role defaults to 'other' if the title has no noun, and the seniority to 'mid' if it has no level.
    """
    titles = (
        jobs.groupBy("title")
        .agg(F.count("*").alias("n_postings"))
        .withColumn("known", _extract_canonical_words("title"))
    )
    titles = titles.withColumn(
        "noun",
        F.coalesce(
            _first_match("known", JOB_NOUNS), _first_match("known", LEADER_NOUNS)
        ),
    )

    before_noun = F.slice(
        "known", 1, F.array_position("known", F.col("noun")).cast("int")
    )
    field = _first_match(F.concat(F.reverse(before_noun), "known"), FIELDS)
    noun = F.when(F.col("noun").isin(*LEADER_NOUNS), "manager").otherwise(F.col("noun"))
    is_lead = F.array_contains("known", "head") | (
        F.array_contains("known", "manager") & (noun != "manager")
    )
    levels = F.array_intersect(
        _array_literal(LEVELS), F.array_append("known", F.when(is_lead, "lead"))
    )
    return titles.select(
        "title",
        F.when(noun.isNull(), "other")
        .otherwise(F.concat_ws(" ", field, noun))
        .alias("role"),
        F.coalesce(F.get(levels, 0), F.lit("mid")).alias("seniority"),
        "n_postings",
    )


def classify_titles_by_terms(
    jobs: DataFrame, title_terms: DataFrame, mend_spelling: bool = False
) -> DataFrame:
    """Classify titles like ``canonical_job_titles``, taking roles and levels from a table of terms.

    A term matches a title that contains all its words, ignoring order, case and accents. Matches are ranked by highest
    priority, then most words, then lowest ``term_id``. With no match, the role is 'other' and the seniority
    'unspecified'.

    With ``mend_spelling``, out-of-vocabulary typos and compounds are mapped to role words: 'Anayste' to 'analyste', and
    'Kreditanalyst' to 'analyst'. Seniority words are not fuzzy-matched, so 'trainer' does not become 'trainee'.
    """
    terms = title_terms.withColumn("needed", F.array_distinct(unaccented_words("term")))
    # Use each term's longest word as the join key, since it tends to be the most selective.
    join_key = F.array_max(
        F.transform("needed", lambda word: F.struct(F.length(word), word.alias("word")))
    )["word"]
    titles = jobs.groupBy("title").agg(F.count("*").alias("n_postings"))
    tokenized = titles.withColumn("words", F.array_distinct(unaccented_words("title")))
    if mend_spelling:
        tokenized = _correct_spelling(checkpoint(tokenized), terms)
    words = tokenized.withColumn("word", F.explode_outer("words"))
    candidates = words.join(
        broadcast_if_small(terms.withColumn("word", join_key)), "word", "left"
    )

    def pick_label(kind: str, default: str) -> Column:
        is_match = (F.col("kind") == kind) & (
            F.array_size(F.array_except("needed", "words")) == 0
        )
        rank = F.when(
            is_match, F.struct("priority", F.array_size("needed"), -F.col("term_id"))
        )
        return F.coalesce(F.max_by("label", rank), F.lit(default)).alias(kind)

    labelled = candidates.groupBy("title", "n_postings").agg(
        pick_label("role", "other"), pick_label("seniority", "unspecified")
    )
    return labelled.select("title", "role", "seniority", "n_postings")


def demand_and_pay_by_role(
    jobs: DataFrame, title_terms: DataFrame | None = None
) -> DataFrame:
    """Compute the posting count, share of all postings and median salary per role and seniority.

    Titles are classified with ``title_terms`` if given, and with the built-in vocabulary otherwise.
    """
    jobs = jobs.select(null_to_empty("title").alias("title"), "salary_eur")
    if title_terms is None:
        titles = canonical_job_titles(jobs)
    else:
        titles = classify_titles_by_terms(jobs, title_terms, mend_spelling=True)
    labelled = jobs.join(broadcast_if_small(titles.drop("n_postings")), "title")
    salary_stats = checkpoint(medians(labelled, ["role", "seniority"], "salary_eur"))
    return with_totals(
        salary_stats, salary_stats.agg(F.sum("n_rows").alias("n_all"))
    ).select(
        "role",
        "seniority",
        F.col("n_rows").alias("n_postings"),
        percent("n_rows", "n_all").alias("pct_of_postings"),
        F.col("n_values").alias("n_with_salary"),
        round_to_euros("median").alias("median_salary_eur"),
    )


def _correct_spelling(titles: DataFrame, terms: DataFrame) -> DataFrame:
    """Replace out-of-vocabulary ``words`` with matching role words, looking up each distinct word once."""
    words = titles.select("title", "n_postings", F.explode_outer("words").alias("word"))
    vocabulary = terms.select("kind", F.explode("needed").alias("word"))
    unknown_words = (
        words.select("word").distinct().join(vocabulary, "word", "left_anti")
    )
    corrections = broadcast_if_small(
        find_spelling_candidates(
            unknown_words, vocabulary.filter(F.col("kind") == "role")
        )
    )
    by_title = words.join(corrections, "word", "left").groupBy("title", "n_postings")
    return by_title.agg(F.collect_set(F.coalesce("meant", "word")).alias("words"))


def _extract_canonical_words(title_column: str) -> Column:
    """Return the canonical forms of a title's known words and phrases in order, splitting field-noun compounds."""

    def build_pattern(words: Iterable[str]) -> str:
        spellings = [
            spelling for spelling, word in _CANONICAL_WORDS.items() if word in words
        ]
        return "|".join(sorted(spellings, key=len, reverse=True))

    normalized = F.array_join(unaccented_words(title_column), " ")
    separated = F.regexp_replace(
        normalized, rf"({build_pattern(JOB_NOUNS | LEADER_NOUNS)})(in|e)?\b", " $1"
    )
    matches = F.regexp_extract_all(
        F.replace(separated, F.lit("  "), F.lit(" ")),
        F.lit(rf"\b({build_pattern(_CANONICAL_WORDS)})\b"),
        1,
    )
    canonical_map = F.str_to_map(
        F.lit(
            ",".join(
                f"{spelling}:{word}" for spelling, word in _CANONICAL_WORDS.items()
            )
        )
    )
    return F.transform(matches, lambda spelling: canonical_map[spelling])


def _first_match(words: Column | str, vocabulary: Iterable[str]) -> Column:
    return F.get(F.array_intersect(words, _array_literal(vocabulary)), 0)


def _array_literal(words: Iterable[str]) -> Column:
    return F.split(F.lit(",".join(words)), ",")
