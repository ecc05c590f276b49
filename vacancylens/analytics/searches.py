"""Search yield relative to API call cost. A search is one phrase in one country."""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from vacancylens.analytics.collection import SEARCH_KEY
from vacancylens.functions.numbers import percent
from vacancylens.operators.cleaning import drop_null_ids
from vacancylens.operators.materialize import (
    broadcast_if_small,
    checkpoint,
    local_table,
)
from vacancylens.operators.ordering import top_per_group
from vacancylens.operators.pages import page_number

# Ids returned by more searches than this are salted to spread pair generation across tasks.
_SEARCHES_PER_TASK = 256

# Number of searches compared per batch, one for each bit of a positive bigint.
_SHORTLIST_SIZE = 63

_PLAN_SCHEMA = (
    "step int, country string, search_query string, n_new bigint, n_covered bigint"
)


def search_yield(postings: DataFrame) -> DataFrame:
    """Count each search's pages, hits, distinct ids, exclusive ids and ids retained after deduplication."""
    pages = postings.groupBy(*SEARCH_KEY, "file_name").agg(
        F.count_distinct("pos").alias("n_sightings")
    )
    cost = pages.groupBy(*SEARCH_KEY).agg(
        F.count("*").alias("n_pages"), F.sum("n_sightings").alias("n_sightings")
    )

    valid_postings = drop_null_ids(postings)
    id_counts = valid_postings.groupBy(*SEARCH_KEY).agg(
        F.count_distinct("id").alias("n_ids")
    )
    search = F.struct(*SEARCH_KEY)
    first_searches = valid_postings.groupBy("id").agg(
        F.min_by(search, F.struct("file_name", "pos")).alias("winner"),
        (F.min(search) == F.max(search)).alias("alone"),
    )
    retained_counts = (
        first_searches.select("winner.*", "alone")
        .groupBy(*SEARCH_KEY)
        .agg(F.count_if("alone").alias("n_exclusive"), F.count("*").alias("n_kept"))
    )
    return (
        cost.join(id_counts, SEARCH_KEY, "left")
        .join(retained_counts, SEARCH_KEY, "left")
        .fillna(0)
    )


def page_depth_yield(postings: DataFrame) -> DataFrame:
    """Count pages fetched and ids not seen on an earlier page of any search, per country and page number.

    ``pct_found`` is the share of the country's ids that a collection would find if it stopped at that page.
    """
    paged = postings.withColumn("page", page_number()).filter(F.col("page").isNotNull())
    cost = paged.groupBy("country", "page").agg(
        F.count_distinct("file_name").alias("n_pages")
    )
    first_pages = (
        drop_null_ids(paged).groupBy("country", "id").agg(F.min("page").alias("page"))
    )
    new_id_counts = first_pages.groupBy("country", "page").agg(
        F.count("*").alias("n_new")
    )
    country_window = Window.partitionBy("country")
    pct_found = percent(
        F.sum("n_new").over(country_window.orderBy("page")),
        F.sum("n_new").over(country_window),
    )
    return (
        cost.join(new_id_counts, ["country", "page"], "left")
        .fillna({"n_new": 0})
        .withColumn("pct_found", pct_found)
    )


def search_overlap(postings: DataFrame, min_shared: int = 5) -> DataFrame:
    """Return same-country search pairs that share at least ``min_shared`` ids, with their exact Jaccard similarity.

    A promoted id appears in nearly every search, so a self-join on it would take quadratic time. To avoid this, each
    search's ``min_shared - 1`` most frequent ids are pruned (prefix filtering; Chaudhuri, Ganti and Kaushik,
    ICDE 2006). A qualifying pair still matches on another id, and the pruned ids are then looked up only for pairs
    that could reach ``min_shared``.
    """
    hits = checkpoint(_distinct_search_hits(postings))
    id_frequencies = (
        hits.groupBy("country", "id")
        .agg(F.count("*").alias("n_searches"))
        .filter(F.col("n_searches") > 1)
    )
    shared_hits = checkpoint(
        hits.join(broadcast_if_small(id_frequencies), ["country", "id"])
    )

    frequency_key = F.struct("n_searches", "id")
    frequent_ids = (
        top_per_group(shared_hits, SEARCH_KEY, min_shared, frequency_key.desc())
        .groupBy(*SEARCH_KEY)
        .agg(
            F.collect_list(F.when(F.col("place") < min_shared, frequency_key)).alias(
                "set_aside"
            ),
            F.max(F.when(F.col("place") == min_shared, frequency_key)).alias("cut"),
        )
    )
    search_sizes = hits.groupBy(*SEARCH_KEY).count()
    searches = broadcast_if_small(
        frequent_ids.filter(F.col("cut").isNotNull()).join(search_sizes, SEARCH_KEY)
    )
    prefixes = shared_hits.join(searches, SEARCH_KEY).filter(
        frequency_key <= F.col("cut")
    )

    candidates = _count_shared_ids(checkpoint(prefixes.select(*shared_hits.columns)))
    for side in "ab":
        base_names = {
            "search_query": "query",
            "set_aside": "set_aside",
            "cut": "cut",
            "count": "n",
        }
        renames = {
            name: f"{base_name}_{side}" for name, base_name in base_names.items()
        }
        candidates = candidates.join(
            searches.withColumnsRenamed(renames), ["country", f"query_{side}"]
        )

    pairs = _add_pruned_id_counts(candidates, shared_hits, min_shared).filter(
        F.col("n_shared") >= min_shared
    )
    return pairs.withColumn(
        "jaccard", F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))
    )


def search_cover_plan(postings: DataFrame, steps: int = 12) -> DataFrame:
    """Select searches by greedy set cover, at each step taking the one that adds the most uncovered ids.

    A search's marginal gain never increases, so selection runs on a shortlist of the top searches for as long as the
    best one outranks the last computed gain of every other search. Only then are all gains recomputed. The result is
    the same as recomputing after every step.
    """
    spark, uncovered, selected = (
        postings.sparkSession,
        _distinct_search_hits(postings),
        [],
    )
    while len(selected) < steps:
        uncovered = checkpoint(uncovered)
        gains = uncovered.groupBy(*SEARCH_KEY).agg(F.count("*").alias("n_new"))
        top_searches = gains.orderBy(F.desc("n_new"), *SEARCH_KEY).take(
            _SHORTLIST_SIZE + 1
        )
        if not top_searches:
            break
        selected += _pick_from_shortlist(uncovered, top_searches, steps - len(selected))
        selected_df = F.broadcast(local_table(spark, selected, gains.schema))
        uncovered = uncovered.join(
            uncovered.join(selected_df, SEARCH_KEY).select("id"), "id", "left_anti"
        )

    rows = [
        (step, *pick, sum(gain for *_, gain in selected[:step]))
        for step, pick in enumerate(selected, start=1)
    ]
    plan = local_table(spark, rows, _PLAN_SCHEMA)
    postings_by_step = postings.join(F.broadcast(plan), SEARCH_KEY).groupBy(
        *plan.columns
    )
    page_counts = postings_by_step.agg(F.count_distinct("file_name").alias("n_pages"))
    return page_counts.select(
        "step", *SEARCH_KEY, "n_pages", "n_new", "n_covered"
    ).orderBy("step")


def _distinct_search_hits(postings: DataFrame) -> DataFrame:
    return drop_null_ids(postings).select(*SEARCH_KEY, "id").distinct()


def _count_shared_ids(hits: DataFrame) -> DataFrame:
    """Count the ids in ``hits`` shared by each search pair, as ``(country, query_a, query_b, n_met)``."""
    fits_task = F.col("n_searches") <= _SEARCHES_PER_TASK
    pairs = _count_pairs_from_arrays(hits.filter(fits_task)).unionByName(
        _count_pairs_with_salted_join(hits.filter(~fits_task))
    )
    canonical_pairs = pairs.filter(F.col("query_a") < F.col("query_b"))
    return canonical_pairs.groupBy("country", "query_a", "query_b").agg(
        F.sum("n_ids").alias("n_met")
    )


def _count_pairs_from_arrays(hits: DataFrame) -> DataFrame:
    """Return ``(country, query_a, query_b, n_ids)`` for low-frequency ids, exploding each distinct query array once."""
    per_id = hits.groupBy("country", "id").agg(
        F.sort_array(F.collect_list("search_query")).alias("queries")
    )
    groups = (
        per_id.filter(F.array_size("queries") > 1)
        .groupBy("country", "queries")
        .agg(F.count("*").alias("n_ids"))
    )
    return (
        groups.withColumn("query_a", F.explode("queries"))
        .withColumn("query_b", F.explode("queries"))
        .drop("queries")
    )


def _count_pairs_with_salted_join(hits: DataFrame) -> DataFrame:
    """Return search pair counts for ids of any frequency, using a salted self-join to avoid skew."""
    representatives = hits.join(
        checkpoint(_select_representative_ids(hits)), ["country", "id"]
    )
    n_salts = F.ceil(F.col("n_finders") / _SEARCHES_PER_TASK)
    salt = F.pmod(F.xxhash64("search_query"), n_salts).alias("salt")
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("salt")
    left = representatives.select(
        "country", "id", salt, F.col("search_query").alias("query_a"), "n_ids"
    )
    right = representatives.select(
        "country", "id", all_salts, F.col("search_query").alias("query_b")
    )
    return left.join(right, ["country", "id", "salt"]).drop("id", "salt")


def _select_representative_ids(hits: DataFrame) -> DataFrame:
    """Select one ``id`` per group of ``n_ids`` ids returned by the same ``n_finders`` searches, to pair them only once.

    Each set of searches is identified by a 128-bit fingerprint, which avoids collecting its members into an array.
    """
    fingerprints = {
        f"mark_{seed}": F.bit_xor(F.xxhash64(F.lit(seed), "search_query"))
        for seed in (1, 2)
    }
    per_id = hits.groupBy("country", "id").agg(
        F.count("*").alias("n_finders"),
        *[fingerprint.alias(name) for name, fingerprint in fingerprints.items()],
    )
    groups = per_id.filter(F.col("n_finders") > 1).groupBy(
        "country", "n_finders", *fingerprints
    )
    return groups.agg(F.min("id").alias("id"), F.count("*").alias("n_ids")).drop(
        *fingerprints
    )


def _add_pruned_id_counts(
    candidates: DataFrame, hits: DataFrame, min_shared: int
) -> DataFrame:
    """Add the shared ids that were pruned from one or both searches to each pair's count.

    All of a search's ids above its cutoff were pruned, so only ids up to the cutoff need a lookup. Pairs are dropped
    before each shuffle if they cannot reach ``min_shared``.
    """

    def build_lookup_keys(side: str, other_side: str) -> Column:
        unresolved = F.filter(
            f"set_aside_{side}",
            lambda frequency_key: frequency_key <= F.col(f"cut_{other_side}"),
        )
        other_query = F.col(f"query_{other_side}").alias("search_query")
        return F.transform(
            unresolved,
            lambda frequency_key: F.struct(
                frequency_key["id"].alias("id"), other_query
            ),
        )

    pair_columns = ["country", "query_a", "query_b", "n_a", "n_b"]
    n_known = F.col("n_met") + F.array_size(
        F.array_intersect("set_aside_a", "set_aside_b")
    )
    lookup_keys = F.concat(build_lookup_keys("a", "b"), build_lookup_keys("b", "a"))
    viable_pairs = candidates.filter(n_known + F.array_size(lookup_keys) >= min_shared)
    lookups = viable_pairs.select(
        *pair_columns, n_known.alias("n_known"), F.inline_outer(lookup_keys)
    )
    joined = lookups.join(hits, [*SEARCH_KEY, "id"], "left")
    # Unmatched rows add nothing to the count. Keep them only to preserve pairs that qualify without any match.
    retained = joined.filter(
        F.col("n_searches").isNotNull() | (F.col("n_known") >= min_shared)
    )
    return retained.groupBy(*pair_columns).agg(
        (F.max("n_known") + F.count("n_searches")).alias("n_shared")
    )


def _pick_from_shortlist(
    uncovered: DataFrame, top_searches: list[Row], max_picks: int
) -> list[tuple[str, str, int]]:
    """Greedily select ``(country, search_query, n_new)`` while no search outside the shortlist could rank higher.

    Each id is reduced to a bitmask of the shortlisted searches that returned it, and ids are counted per mask.
    """

    def sort_key(search: tuple[str, str, int]) -> tuple[int, str, str]:
        country, search_query, n_new = search
        return -n_new, country, search_query

    shortlist = top_searches[:_SHORTLIST_SIZE]
    excluded = top_searches[_SHORTLIST_SIZE:]
    bits = [
        (country, search_query, 1 << index)
        for index, (country, search_query, _) in enumerate(shortlist)
    ]
    bit_table = local_table(
        uncovered.sparkSession, bits, "country string, search_query string, bit bigint"
    )
    per_id = (
        uncovered.join(F.broadcast(bit_table), SEARCH_KEY)
        .groupBy("id")
        .agg(F.bit_or("bit").alias("mask"))
    )
    mask_counts = checkpoint(per_id.groupBy("mask").count())
    bit_positions = mask_counts.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.lit(len(shortlist) - 1)))
    )
    set_bits = bit_positions.filter(F.getbit("mask", "place") == 1)

    selected, selected_mask = [], 0
    gains = {index: search.n_new for index, search in enumerate(shortlist)}
    while gains and len(selected) < max_picks:
        candidates = {
            (*shortlist[index][:2], n_new): index for index, n_new in gains.items()
        }
        best = min(candidates, key=sort_key)
        if any(
            sort_key(excluded_search) < sort_key(best) for excluded_search in excluded
        ):
            break
        selected.append(best)
        selected_mask |= 1 << candidates[best]
        gains = dict(
            set_bits.filter(F.col("mask").bitwiseAND(selected_mask) == 0)
            .groupBy("place")
            .sum("count")
            .collect()
        )
    return selected
