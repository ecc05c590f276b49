"""Benchmark contamination detection with a prefix-filtered containment join, using only DataFrame operations.

Each window of a benchmark item is a set of shingles, ordered by ascending corpus frequency. A document that contains
the window contains all its shingles, so the prefix filter only needs to join on the rarest one. That shingle's offset
in the window determines a candidate span, which must fit entirely within the document. The remaining candidates are
then verified by comparing their words with the windows exactly.

Corpus shingles pass through a fixed-size Bloom filter as they are generated, which avoids shuffling them regardless
of the benchmark size. The join discards the filter's false positives.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylens.llm.tasks import row_key
from vacancylens.llm.workspace import scratch_tables, store_result
from vacancylens.operators.materialize import broadcast_if_small, collect_bounded

# A word is a run of ASCII letters, digits and non-ASCII characters.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)

# Each document emits one empty sentinel shingle, so its word count comes from the same pass over the corpus.
_EMPTY_WIDTH = 0

# Number of bits each shingle sets within one 64-bit block of the Bloom filter.
_FILTER_BITS = 4


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_pct: int = 5,
    shingle_words: int = 4,
    filter_blocks: int = 1 << 20,
) -> DataFrame:
    """Return ``(key, doc_id, n_words, n_hit, item_ids, contaminated)`` given a benchmark of ``(item_id, text)``.

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter. Matching ignores
    ASCII case. ``n_hit`` counts the document's words covered by any matching window, and ``item_ids`` lists the
    distinct, sorted item IDs of those windows. A document is contaminated if it has hits and they make up at least
    ``min_hit_pct`` percent of its words.

    Items with no words match nothing. Items with a null ID produce hits but are omitted from ``item_ids``. Duplicate
    items count once. Null text has no words.

    ``shingle_words`` and ``filter_blocks`` only affect performance. The latter caps the row count of the broadcast
    Bloom filter. One block per five benchmark words gives a false positive rate of about 1%.
    """
    texts = docs.select(row_key(), "text")
    with scratch_tables(docs.sparkSession) as scratch:
        windows = scratch.store(_benchmark_windows(benchmark, window_words))
        benchmark_shingles = _window_shingles(windows, shingle_words)
        corpus_shingles = scratch.store(
            _shingles_in_texts(texts, benchmark_shingles, shingle_words, filter_blocks)
        )
        candidates = _candidate_spans(
            corpus_shingles,
            scratch.store(_prefixes(benchmark_shingles, corpus_shingles)),
        )
        matches = scratch.store(
            _extract_passages(texts, candidates).join(windows, "words").drop("words")
        )

        n_hit = F.coalesce("n_hit", F.lit(0))
        overlap = (
            corpus_shingles.filter(F.col("width") == _EMPTY_WIDTH)
            .join(_hits_by_text(matches), "key", "left")
            .select(
                "key",
                "key.doc_id",
                F.col("n_words").cast("long"),
                n_hit.alias("n_hit"),
                F.coalesce("item_ids", F.array()).alias("item_ids"),
                (
                    (n_hit > 0)
                    & (100 * n_hit >= min_hit_pct * F.col("n_words").cast("long"))
                ).alias("contaminated"),
            )
        )
        return store_result(overlap, "contamination")


def _words() -> Column:
    """Tokenize ``text`` without a regex: one ``translate`` lowercases ASCII letters and maps separators to spaces."""
    text = F.coalesce("text", F.lit(""))
    normalized = F.translate(
        text,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalized, " "), "").alias("words")


def _starts(width: Column) -> Column:
    """Generate one row per zero-based start position of a sliding window of size ``width`` over ``words``."""
    last_start = F.when(width == _EMPTY_WIDTH, 0).when(
        F.size("words") >= width, F.size("words") - width
    )
    return F.explode(F.sequence(F.lit(0), last_start))


def _shingle_hash(start: str, width: Column, max_width: int) -> Column:
    """Hash ``width`` words beginning at ``start``. Positions beyond the width are null, which ``xxhash64`` skips."""
    return F.xxhash64(
        *[F.when(width > i, F.get("words", F.col(start) + i)) for i in range(max_width)]
    )


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct benchmark windows as ``(words, item_ids)``."""
    items = benchmark.select("item_id", _words()).filter(F.size("words") > 0)
    exploded = items.withColumn(
        "start", _starts(F.least(F.size("words"), F.lit(window_words)))
    )
    windows = exploded.select(
        "item_id", F.slice("words", F.col("start") + 1, window_words).alias("words")
    )
    return windows.groupBy("words").agg(F.collect_set("item_id").alias("item_ids"))


def _window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``(words, width, offset, shingle)`` per window shingle. A short window yields one narrower shingle."""
    width = F.col("width")
    spans = windows.withColumn("width", F.least(F.size("words"), F.lit(shingle_words)))
    spans = spans.withColumn("offset", _starts(width))
    return spans.select(
        "words",
        width,
        "offset",
        _shingle_hash("offset", width, shingle_words).alias("shingle"),
    )


def _bloom_block_and_mask(n_blocks: int) -> tuple[Column, Column]:
    """Return the Bloom filter block index and bitmask for the ``shingle`` column."""
    bit_positions = [
        F.shiftright("shingle", 6 * i).bitwiseAND(63).cast("int")
        for i in range(_FILTER_BITS)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    ]
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    return (
        F.pmod(F.shiftright("shingle", 6 * _FILTER_BITS), F.lit(n_blocks)).alias(
            "block"
        ),
        mask,
    )


def _shingles_in_texts(
    texts: DataFrame,
    benchmark_shingles: DataFrame,
    shingle_words: int,
    filter_blocks: int,
) -> DataFrame:
    """Return ``(key, n_words, width, position, shingle)`` for the corpus shingles that pass the Bloom filter.

    The result includes every benchmark match, a few false positives and each document's empty sentinel shingle.
    """
    width = F.col("width")
    widths = [
        row.width
        for row in collect_bounded(
            benchmark_shingles.select(width).distinct(), shingle_words, "shingle widths"
        )
    ]
    exploded = texts.select("key", _words()).withColumn(
        "width", F.explode(F.lit([_EMPTY_WIDTH, *widths]))
    )
    shingles = exploded.withColumn("position", _starts(width)).select(
        "key",
        F.size("words").alias("n_words"),
        width,
        "position",
        _shingle_hash("position", width, shingle_words).alias("shingle"),
    )
    block, mask = _bloom_block_and_mask(filter_blocks)
    bloom_filter = F.broadcast(
        benchmark_shingles.groupBy(block).agg(F.bit_or(mask).alias("bits"))
    )
    passes_filter = (F.col("bits").bitwiseAND(mask) == mask) | (width == _EMPTY_WIDTH)
    return (
        shingles.select("*", block)
        .join(bloom_filter, "block", "left")
        .filter(passes_filter)
        .drop("block", "bits")
    )


def _prefixes(benchmark_shingles: DataFrame, corpus_shingles: DataFrame) -> DataFrame:
    """Return each window's least frequent shingle as distinct ``(shingle, offset, length)`` rows."""
    frequencies = benchmark_shingles.join(
        corpus_shingles.groupBy("shingle").count(), "shingle", "left"
    ).fillna(0, "count")
    rarest = frequencies.groupBy("words").agg(
        F.min(F.struct("count", "shingle", "offset")).alias("rarest")
    )
    return rarest.select(
        "rarest.shingle", "rarest.offset", F.size("words").alias("length")
    ).distinct()


def _candidate_spans(corpus_shingles: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Collect each document's distinct, in-bounds ``(start, length)`` spans with a prefix match into ``places``."""
    start = F.col("position") - F.col("offset")
    in_bounds = (start >= 0) & (start + F.col("length") <= F.col("n_words"))
    candidates = (
        corpus_shingles.filter(F.col("width") != _EMPTY_WIDTH)
        .join(prefixes, "shingle")
        .filter(in_bounds)
    )
    return candidates.groupBy("key").agg(
        F.collect_set(F.struct(start.alias("start"), "length")).alias("places")
    )


def _extract_passages(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract the ``words`` of each candidate span."""
    spans = texts.join(broadcast_if_small(candidates), "key").select(
        "key", _words(), "places"
    )
    spans = spans.select("key", "words", F.inline("places"))
    return spans.withColumn(
        "words", F.slice("words", F.col("start") + 1, F.col("length"))
    )


def _hits_by_text(matches: DataFrame) -> DataFrame:
    last_position = F.col("start") + F.col("length") - 1
    hit_positions = matches.select(
        "key", F.explode(F.sequence("start", last_position)).alias("word")
    )
    hit_items = matches.select("key", F.explode("item_ids").alias("item_id"))
    return (
        hit_positions.unionByName(hit_items, allowMissingColumns=True)
        .distinct()
        .groupBy("key")
        .agg(
            F.count("word").alias("n_hit"),
            F.sort_array(F.collect_list("item_id")).alias("item_ids"),
        )
    )
