"""Extract skill labels from the full text of each posting."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylens.functions.keywords import (
    advert_text,
    keyword_digest,
    labels_where,
    mentions_any,
)
from vacancylens.functions.vocabulary import SKILL_PATTERNS, SKILL_SPELLINGS


def extract_skills(
    postings: DataFrame,
    spellings: Mapping[str, Collection[str]] = SKILL_SPELLINGS,
    patterns: Mapping[str, str] = SKILL_PATTERNS,
) -> DataFrame:
    """Add ``skills``, a sorted array of the labels matched in the title and description.

    A label is defined either by its ``spellings`` or by a Java regular expression in ``patterns``. For a dictionary of
    hundreds of labels or more, use ``vacancylens.operators.term_table``.
    """
    all_spellings = [spelling for label in spellings for spelling in spellings[label]]
    has_keywords = F.col("_digest") != ""
    label_conditions = {
        label: has_keywords & mentions_any("_digest", spellings[label])
        for label in spellings
    }
    label_conditions |= {
        label: advert_text().rlike(pattern) for label, pattern in patterns.items()
    }
    digest_df = postings.withColumn(
        "_digest", keyword_digest(advert_text(), all_spellings)
    )
    return digest_df.withColumn("skills", labels_where(label_conditions)).drop(
        "_digest"
    )


def unnest_skills(tagged_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode ``skills`` into one ``(columns, skill)`` row per element.

    A plain explode would make Spark infer a filter on the array size, which would run the text matching twice.
    """
    return tagged_df.select(*columns, F.explode_outer("skills").alias("skill")).filter(
        F.col("skill").isNotNull()
    )


def job_skills_long(jobs: DataFrame) -> DataFrame:
    """Build the ``(job_id, skill)`` bridge table from the built-in labels. Postings with no labels are omitted."""
    return unnest_skills(extract_skills(jobs), F.col("id").alias("job_id"))
