"""Exact substring deduplication across a corpus, using a distributed sparse suffix array.

1. Sample a sparse set of suffixes that covers all windows of a text (``suffix_sampling``). Drop those with a unique seed.
2. Range-partition the remaining suffixes by their leading bytes, using sampled bounds. Identical suffixes can span
   several buckets, so frequent passages do not cause skew.
3. Sort each bucket with multikey quicksort to find its duplicate windows (``suffix_sort``).
4. Repeat the sort in the reverse direction for windows that may match across a bucket boundary. The few that fall on a
   boundary in both passes are materialized and compared in full.

Hashes are only used to prune candidates; every match is verified on the bytes. Word-level deduplication follows the
same steps, using word codes (``word_codes``) in place of the text.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vacancylens.llm.arrays import unpack_list_array, offsets_to_segment_ids
from vacancylens.llm.suffix_sampling import SAMPLE_SCHEMA, sample_suffixes, seed_length
from vacancylens.llm.suffix_sort import match_bucket
from vacancylens.llm.tasks import (
    SMALL_BATCH_CONF,
    map_batches,
    map_texts,
    row_key,
    text_batches,
    text_bytes,
)
from vacancylens.llm.word_codes import CODE_BYTES, to_text_spans, word_codes
from vacancylens.llm.words import Texts
from vacancylens.llm.workspace import Workspace, scratch_tables, store_result
from vacancylens.session import default_settings

_SUFFIX_SCHEMA = "key struct<doc_id long, text_hash long>, position int, leading binary, trailing binary"
_MATCH_SCHEMA = (
    f"{_SUFFIX_SCHEMA}, n_leading int, n_trailing int, open_lengths array<int>"
)
_SPANS_TYPE = "array<struct<start int, stop int>>"
_RESULT_SCHEMA = f"n_bytes long, spans {_SPANS_TYPE}, kept binary"

# Suffixes are large keys, so limit the sample size. This still keeps buckets within about twice their mean size.
_RANGE_SAMPLING_CONF = {"spark.sql.execution.rangeExchange.sampleSizePerPartition": 10}


def remove_repeated_passages(
    docs: DataFrame,
    length: int = 400,
    whole_characters: bool = False,
    carry: Sequence[str] = ("doc_id",),
    bucket_size: int = 30_000,
    n_words: int | None = None,
    keep_word_runs: bool = False,
) -> DataFrame:
    """Remove duplicate passages from UTF-8 texts.

    Returns the ``carry`` columns with ``n_bytes``, the removed byte ``spans`` and the ``kept`` bytes of each text.

    A byte is removed if it lies in a window of ``length`` bytes that also occurs elsewhere: in another text, in the same
    text, or in a duplicate row. All occurrences are removed. Spans are merged and sorted, and ``stop`` is exclusive.
    With ``whole_characters``, spans are expanded to character boundaries so that ``kept`` is valid UTF-8.

    If ``n_words`` is set (minimum 8), duplicate word n-grams of that size are also removed, regardless of their byte
    length or the whitespace between words. With ``keep_word_runs``, these n-grams are reported in ``word_spans``
    instead of being removed. Both kinds of duplicate are detected on the original input. Null text is treated as empty.
    """
    keyed_docs = docs.select(row_key(), text_bytes())
    df = docs.select(F.struct(*carry).alias("carried"), row_key(), text_bytes())
    df = df.join(repeated_spans(keyed_docs, length, bucket_size), "key", "left")
    if n_words:
        code_spans = repeated_spans(
            keyed_docs, CODE_BYTES * n_words, bucket_size, word_codes
        )
        df = df.join(code_spans.toDF("key", "code_starts", "code_stops"), "key", "left")

    def remove_duplicates(batches):
        for batch, texts in text_batches(batches):
            rows = batch.drop_columns(["key", "carried"]).to_pylist()
            word_spans = [
                to_text_spans(row["text"], _get_sorted_spans(row, "code_"))
                for row in rows
            ]
            spans_to_remove = (
                sorted(_get_sorted_spans(row) + ([] if keep_word_runs else row_spans))
                for row, row_spans in zip(rows, word_spans)
            )
            spans, cleaned_texts = zip(
                *(
                    _remove_spans(row["text"], row_spans, whole_characters)
                    for row, row_spans in zip(rows, spans_to_remove)
                )
            )
            columns = {
                "carried": batch["carried"],
                "n_bytes": np.diff(texts.offsets),
                "spans": spans,
                "kept": cleaned_texts,
            }
            if keep_word_runs:
                columns["word_spans"] = [
                    _remove_spans(row["text"], row_spans, False)[0]
                    for row, row_spans in zip(rows, word_spans)
                ]
            yield columns

    result_schema = StructType.fromDDL(
        f"{_RESULT_SCHEMA}, word_spans {_SPANS_TYPE}"
        if keep_word_runs
        else _RESULT_SCHEMA
    )
    result = map_batches(
        df, remove_duplicates, StructType([df.schema["carried"], *result_schema])
    )
    carry_columns = [
        F.col("carried")[name].alias(name)
        for name in carry
        if name not in result_schema.names
    ]
    return result.select(*carry_columns, *result_schema.names)


def repeated_spans(
    docs: DataFrame,
    length: int,
    bucket_size: int,
    transform: Callable[[Texts], Texts] = lambda texts: texts,
) -> DataFrame:
    """Return ``(key, starts, stops)`` for each ``(key, text)`` with duplicate passages. Spans are sorted and may overlap.

    Lengths and spans refer to the output of ``transform``. It is applied inside the steps that read the texts, because
    a separate step would start a second Python worker per core, which stays alive for the rest of the session.
    """
    seed_len = seed_length(length)
    with default_settings(docs.sparkSession, SMALL_BATCH_CONF), scratch_tables(
        docs.sparkSession
    ) as scratch:
        sampled = map_texts(
            docs,
            lambda: lambda texts: sample_suffixes(transform(texts), length),
            SAMPLE_SCHEMA,
            ["key"],
        )
        sampled = scratch.store(sampled)
        suffixes = scratch.store(
            _extract_suffixes(docs, _shared_anchors(sampled, scratch), transform)
        )
        forward = _sort_and_match(suffixes, length, bucket_size, scratch)
        backward = _sort_and_match(
            forward.dropna(subset="leading"), length, bucket_size, scratch
        )

        def build_span_columns(n_before: Column, n_after: Column) -> list[Column]:
            return [
                (F.col("position") - n_before).alias("start"),
                (F.col("position") + seed_len + n_after).alias("stop"),
            ]

        n_leading = F.col("n_leading")
        n_trailing = F.col("n_trailing")
        n_open = F.col("n_open")
        spans = reduce(
            DataFrame.union,
            [
                sampled.select("key", F.inline("spans")),
                forward.filter(n_leading >= 0).select(
                    "key", *build_span_columns(n_trailing, n_leading)
                ),
                backward.filter(n_leading >= 0).select(
                    "key", *build_span_columns(n_leading, n_trailing)
                ),
                _match_cross_bucket_windows(backward, length).select(
                    "key", *build_span_columns(length - n_open, n_open - seed_len)
                ),
            ],
        )
        spans_by_doc = spans.groupBy("key").agg(
            F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans")
        )
        spans_by_doc = spans_by_doc.select(
            "key",
            F.col("spans.start").alias("starts"),
            F.col("spans.stop").alias("stops"),
        )
        return store_result(spans_by_doc, "repeated-spans")


def _shared_anchors(sampled: DataFrame, scratch: Workspace) -> DataFrame:
    """Return, for each document, the anchors whose seed hash occurs more than once in the corpus."""
    anchors = sampled.select("key", F.inline("anchors"))
    duplicate_seeds = scratch.store(
        anchors.groupBy("seed_hash")
        .count()
        .filter(F.col("count") > 1)
        .select("seed_hash")
    )
    anchors_by_doc = anchors.join(duplicate_seeds, "seed_hash", "left_semi").groupBy(
        "key"
    )
    sorted_anchors = F.sort_array(F.collect_set(F.struct("position", "start", "stop")))
    return scratch.store(anchors_by_doc.agg(sorted_anchors.alias("anchors")))


def _extract_suffixes(
    docs: DataFrame, anchors: DataFrame, transform: Callable[[Texts], Texts]
) -> DataFrame:
    """Extract one suffix per anchor, with enough bytes on each side to cover the anchor's windows."""

    def extract(batches):
        for batch, texts in text_batches(batches):
            texts = transform(texts)
            (positions, offsets), (starts, _), (stops, _) = (
                unpack_list_array(batch[name]) for name in anchor_fields
            )
            row_indices, data = offsets_to_segment_ids(offsets), texts.data.tobytes()
            byte_offsets = (
                np.array([starts, positions, stops]) + texts.offsets[row_indices]
            ).T.tolist()
            yield {
                "key": batch["key"].take(row_indices),
                "position": positions,
                "leading": [data[position:stop] for _, position, stop in byte_offsets],
                "trailing": [
                    data[start:position][::-1] for start, position, _ in byte_offsets
                ],
            }

    anchor_fields = ("position", "start", "stop")
    anchors = anchors.select("key", *[f"anchors.{name}" for name in anchor_fields])
    return map_batches(docs.join(anchors, "key"), extract, _SUFFIX_SCHEMA)


def _sort_and_match(
    suffixes: DataFrame, length: int, bucket_size: int, scratch: Workspace
) -> DataFrame:
    def match_partition(batches):
        if bucket := list(batches):
            bucket = pa.concat_batches(bucket)
            yield match_bucket(bucket, length, seed_length(length))

    n_buckets = max(1, math.ceil(suffixes.count() / bucket_size))
    row_id = F.monotonically_increasing_id().alias("serial")
    indexed_suffixes = suffixes.select("key", "position", "leading", "trailing", row_id)
    with default_settings(suffixes.sparkSession, _RANGE_SAMPLING_CONF):
        return scratch.store(
            map_batches(
                indexed_suffixes.repartitionByRange(n_buckets, "leading", "serial"),
                match_partition,
                _MATCH_SCHEMA,
            )
        )


def _match_cross_bucket_windows(matches: DataFrame, length: int) -> DataFrame:
    """Return unresolved windows found in multiple buckets. Each bucket emits a window once, which bounds group size."""
    windows = matches.withColumn("n_open", F.explode("open_lengths")).select(
        "key",
        "position",
        "n_open",
        F.substring("leading", 1, F.col("n_open")).alias("leading"),
        F.substring("trailing", 1, length - F.col("n_open")).alias("trailing"),
    )
    n_equal = F.count("*").over(Window.partitionBy("leading", "trailing"))
    return windows.withColumn("n_equal", n_equal).filter(F.col("n_equal") > 1)


def _get_sorted_spans(row: dict, prefix: str = "") -> list[tuple[int, int]]:
    """Return a row's sorted text spans, or its word-code spans if ``prefix`` is ``code_``."""
    return list(zip(row.get(f"{prefix}starts") or [], row.get(f"{prefix}stops") or []))


def _remove_spans(
    text: bytes, spans: list[tuple[int, int]], whole_characters: bool
) -> tuple[list[tuple], bytes]:
    """Merge sorted spans and remove them from the text. Return the merged spans and the remaining bytes."""
    merged = []
    for start, stop in spans:
        while whole_characters and start > 0 and text[start] & 0xC0 == 0x80:
            start -= 1
        while whole_characters and stop < len(text) and text[stop] & 0xC0 == 0x80:
            stop += 1
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    bounds = [0, *(bound for span in merged for bound in span), len(text)]
    return merged, b"".join(
        text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
    )
