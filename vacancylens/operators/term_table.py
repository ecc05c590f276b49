"""Extract skill labels using a dictionary table of literal terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylens.functions.keywords import advert_text, contains_term
from vacancylens.functions.text import WORD_CHARACTER
from vacancylens.operators.materialize import broadcast_if_small


def tag_with_term_table(jobs: DataFrame, skill_terms: DataFrame) -> DataFrame:
    """Return ``(job_id, skill, n_terms)``, counting each skill's dictionary rows that match a posting as whole words.

    Overlapping terms all match, and matching is case-insensitive unless a term's ``match_case`` is true. Terms are
    joined to postings on their rarest token and only those candidates are checked, so the cost per posting doesn't grow
    with the dictionary. The token join excludes the full text to avoid duplicating it for each token.
    """
    texts = jobs.select(F.col("id").alias("job_id"), advert_text().alias("text"))
    tokens = texts.select(
        "job_id", F.explode(F.array_distinct(_tokenize("text"))).alias("token")
    )
    candidates = tokens.join(
        broadcast_if_small(_with_rarest_token(_normalise_terms(skill_terms))), "token"
    )
    search_text = F.when(F.col("match_case"), F.col("text")).otherwise(F.lower("text"))
    matches = texts.join(candidates, "job_id").filter(
        contains_term(search_text, F.col("term"))
    )
    return matches.groupBy("job_id", "skill").agg(F.sum("n_rows").alias("n_terms"))


def _normalise_terms(skill_terms: DataFrame) -> DataFrame:
    """Normalise and deduplicate terms, recording each term's dictionary row count in ``n_rows``."""
    match_case = F.coalesce("match_case", F.lit(False))
    term = F.when(match_case, F.trim("term")).otherwise(F.lower(F.trim("term")))
    valid_df = skill_terms.select(
        "skill", term.alias("term"), match_case.alias("match_case")
    ).filter(F.col("term") != "")
    return valid_df.groupBy(*valid_df.columns).agg(F.count("*").alias("n_rows"))


def _with_rarest_token(terms: DataFrame) -> DataFrame:
    """Add each term's rarest ``token`` across all terms, preferring the longest on ties. Punctuation ranks last."""
    tokens = terms.withColumn("token", F.explode(_tokenize("term")))
    tokens_with_counts = tokens.join(tokens.groupBy("token").count(), "token")
    sort_key = F.struct(
        ~F.col("token").rlike(WORD_CHARACTER), "count", -F.length("token"), "token"
    )
    return tokens_with_counts.groupBy(*terms.columns).agg(
        F.min_by("token", sort_key).alias("token")
    )


def _tokenize(column: str) -> Column:
    """Split text into lowercase words and individual non-word characters, skipping spaces.

    Greek final sigma is normalised because the lowercase form of sigma depends on what follows it.
    """
    normalised_text = F.replace(F.lower(column), F.lit("ς"), F.lit("σ"))
    return F.regexp_extract_all(normalised_text, F.lit(f"{WORD_CHARACTER}+|[^ ]"), 0)
