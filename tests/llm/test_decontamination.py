"""Test benchmark decontamination against a brute-force sliding-window reference."""

import random
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_tuples,
    documents,
    split_normalized_words,
    generate_text,
)
from vacancylens.llm import decontamination
from vacancylens.llm.decontamination import find_contamination
from vacancylens.operators.materialize import broadcast_if_small, local_table

COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def benchmark(spark, items):
    return local_table(spark, items, "item_id long, text string")


def reference_overlap(texts, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_normalized_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[tuple(words[start : start + 13])].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in enumerate(texts):
        words = split_normalized_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(
            matched_ids - {None}
        ), bool(hit_positions) and 20 * len(hit_positions) >= len(words)


@pytest.mark.parametrize(
    "max_broadcast_bytes, filter_blocks", [(1 << 20, 1 << 20), (0, 1)]
)
def test_overlap_matches_sliding_window_reference(
    spark, many_partitions, monkeypatch, max_broadcast_bytes, filter_blocks
):
    monkeypatch.setattr(
        decontamination,
        "broadcast_if_small",
        lambda df: broadcast_if_small(df, max_broadcast_bytes),
    )
    rng = random.Random(8)
    items = [
        (item_id, generate_text(item_id, size))
        for item_id, size in enumerate([2, 3, 5, 12, 13, 14, 40, 40])
    ]
    items += [
        (10, items[6][1].upper()),
        items[7],
        (None, "ha ha"),
        (11, None),
        (12, "?!"),
        (13, "東京"),
        (14, "a b " * 9),
    ]

    def random_excerpt():
        words = rng.choice(items[:9])[1].split()
        return " - ".join(words[rng.randrange(3) :][: rng.randrange(10, 30)])

    texts = [
        *EDGE_CASE_TEXTS,
        "b a " * 20,
        *(
            f"{random_excerpt()} {generate_text(-n, rng.randrange(300))} {random_excerpt()}"
            for n in range(100, 250)
        ),
    ]
    overlap_df = find_contamination(
        documents(spark, texts), benchmark(spark, items), filter_blocks=filter_blocks
    )
    assert as_tuples(overlap_df, *COLUMNS) == list(reference_overlap(texts, items))


def test_five_percent_threshold_is_inclusive_and_applied_per_row(spark):
    rows = [
        (1, "Needle" + " hay" * 19),
        (1, "Needle" + " hay" * 19),
        (1, "needle" + " hay" * 20),
        (None, "needle"),
    ]
    assert as_tuples(
        find_contamination(documents(spark, rows), benchmark(spark, [(7, "needle")])),
        *COLUMNS,
    ) == [
        (None, 1, 1, [7], True),
        (1, 20, 1, [7], True),
        (1, 20, 1, [7], True),
        (1, 21, 1, [7], False),
    ]


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, "a b")])
    ).isEmpty()
    overlap_df = find_contamination(documents(spark, ["a b"]), benchmark(spark, []))
    assert as_tuples(overlap_df, *COLUMNS) == [(0, 2, 0, [], False)]
