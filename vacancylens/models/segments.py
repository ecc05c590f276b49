"""Market segmentation using k-means clustering on the postings' skill sets.

Initialization is deterministic: segments are split one at a time on their highest-variance skill, then refined with
Lloyd's algorithm. Each iteration is one integer aggregation over the distinct skill baskets, so the clustering is
independent of partitioning. No segment is ever empty.
"""

import json
import logging
import math
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylens.functions.numbers import percent, round_to_euros
from vacancylens.operators.bridge import tagged_jobs
from vacancylens.operators.materialize import checkpoint, collect_bounded
from vacancylens.operators.medians import medians

logger = logging.getLogger(__name__)

_MAX_CENTRE_ENTRIES = 1_000_000

# Posting counts by segment and skill. The None key holds the segment's total posting count.
_SegmentCounts = dict[int, Counter]


def market_segments(
    jobs: DataFrame, job_skills: DataFrame, k: int = 6, max_iterations: int = 10
) -> DataFrame:
    """Return the tagged postings with their ``skills``, ``segment`` and ``squared_distance`` to its centroid."""
    postings = checkpoint(tagged_jobs(jobs.select("id", "salary_eur"), job_skills))
    baskets = checkpoint(postings.groupBy("skills").agg(F.count("*").alias("n")))
    segment, segment_counts = _split_segments(baskets, k)
    for iteration in range(max_iterations if len(segment_counts) > 1 else 0):
        nearest_segment = _nearest_centre(segment_counts)
        updated_counts = _count_by_segment(baskets, nearest_segment)
        if updated_counts == segment_counts or len(updated_counts) < len(
            segment_counts
        ):
            break
        segment, segment_counts = nearest_segment, updated_counts
        if iteration + 1 == max_iterations:
            logger.warning(
                "postings were still changing segments after %d steps", max_iterations
            )

    distance_cases = [
        F.when(F.col("segment") == segment_id, _squared_distance(counts))
        for segment_id, counts in segment_counts.items()
    ]
    return postings.withColumns(
        {"n_skills": F.array_size("skills"), "segment": segment}
    ).withColumn(
        "squared_distance",
        F.greatest(F.coalesce(*distance_cases, F.lit(0.0)), F.lit(0.0)),
    )


def segment_profiles(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's size, median salary and ``skill_shares`` (percentage of its postings with each skill)."""
    counts = (
        segmented_df.select("segment", F.explode("skills").alias("skill"))
        .groupBy("segment", "skill")
        .count()
    )
    entries = F.sort_array(F.collect_list(F.struct("skill", "count")))
    count_maps = counts.groupBy("segment").agg(
        F.map_from_entries(entries).alias("counts")
    )
    return (
        medians(segmented_df, ["segment"], "salary_eur")
        .join(count_maps, "segment")
        .select(
            "segment",
            F.col("n_rows").alias("n_postings"),
            F.col("n_values").alias("n_with_salary"),
            round_to_euros("median").alias("median_salary_eur"),
            F.transform_values(
                "counts", lambda _, count: percent(count, "n_rows")
            ).alias("skill_shares"),
        )
    )


def _split_segments(baskets: DataFrame, k: int) -> tuple[Column, _SegmentCounts]:
    """Split segments until there are ``k`` of them or each contains only one distinct basket."""
    predicates = [F.lit(True)]
    while True:
        segment = F.coalesce(
            *[
                F.when(predicate, segment_id)
                for segment_id, predicate in enumerate(predicates)
            ]
        )
        segment_counts = _count_by_segment(baskets, segment)
        candidate_splits = [
            (n * (counts[None] - n) / counts[None], segment_id, skill)
            for segment_id, counts in segment_counts.items()
            for skill, n in counts.items()
            if n < counts[None]
        ]
        if len(predicates) == k or not candidate_splits:
            return segment, segment_counts
        _, segment_id, skill = max(candidate_splits)
        has_skill = F.array_contains("skills", skill)
        predicates.append(predicates[segment_id] & has_skill)
        predicates[segment_id] &= ~has_skill


def _count_by_segment(baskets: DataFrame, segment: Column) -> _SegmentCounts:
    skill_rollup = F.explode(F.array_append("skills", F.lit(None).cast("string")))
    counts_df = (
        baskets.withColumn("segment", segment)
        .withColumn("label", skill_rollup)
        .groupBy("segment", "label")
        .sum("n")
    )
    segment_counts = defaultdict(Counter)
    for segment_id, skill, n in collect_bounded(
        counts_df, _MAX_CENTRE_ENTRIES, "labels in all segments"
    ):
        segment_counts[segment_id][skill] = n
    return dict(segment_counts)


def _nearest_centre(segment_counts: _SegmentCounts) -> Column:
    candidates = [
        F.struct(
            _squared_distance(counts).alias("distance"),
            F.lit(segment_id).alias("segment"),
        )
        for segment_id, counts in segment_counts.items()
    ]
    return F.least(*candidates)["segment"]


def _squared_distance(counts: Counter) -> Column:
    """Compute a basket's squared distance to the centroid by adjusting the centroid's squared norm for each skill."""
    centroid = {
        skill: n / counts[None] for skill, n in counts.items() if skill is not None
    }
    centroid_map = F.from_json(F.lit(json.dumps(centroid)), "map<string, double>")

    def add_skill(distance: Column, skill: Column) -> Column:
        return (
            distance
            + 1
            - 2 * F.coalesce(F.try_element_at(centroid_map, skill), F.lit(0))
        )

    return F.aggregate(
        "skills", F.lit(math.fsum(share**2 for share in centroid.values())), add_skill
    )
