"""Test near-duplicate grouping against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_tuples,
    documents,
    lower,
    generate_text,
    split_on_whitespace,
)
from vacancylens.llm.minhash import MinHash, ShingleSets, signatures
from vacancylens.llm.near_duplicates import near_duplicates
from vacancylens.llm.star_components import star_components
from vacancylens.llm.words import Texts
from vacancylens.operators.materialize import local_table


def shingles(text, shingle_size):
    words = split_on_whitespace(lower(text))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def reference_duplicate_groups(texts, shingle_size):
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if x and 100 * len(x & y) >= 80 * (len(x) + len(y) - len(x & y))
    ]
    return [
        (node, len(shingle_sets[node]), root, node == root)
        for node, root in reference_connected_components(
            range(len(shingle_sets)), edges
        ).items()
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(
    "minhash, block_size",
    [
        (MinHash(shingle_words=2), 128),
        (MinHash(shingle_words=5), 6),
        (MinHash(shingle_words=2, bands=10, band_size=1), 6),
    ],
)
def test_groups_match_all_pairs_reference(spark, many_partitions, minhash, block_size):
    rng = random.Random(4)
    cluster = [
        apply_random_edits(generate_text("crowd", 150), rng.randrange(12), rng)
        for _ in range(90)
    ]
    chain = [generate_text("chain", 150)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 3, rng))
    outliers = [
        apply_random_edits(generate_text("crowd", 150), 14, rng) for _ in range(15)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "X",
        "Ü",
        "ü",
        "a b",
        "A  b",
        *cluster,
        *chain,
        *outliers,
        *(apply_random_edits(text, 1, rng) for text in outliers),
    ]
    rng.shuffle(texts)
    groups_df = near_duplicates(documents(spark, texts), minhash, block_size)
    assert as_tuples(groups_df, "*") == reference_duplicate_groups(
        texts, minhash.shingle_words
    )


def test_threshold_is_inclusive(spark):
    def build_text(prefix, n_words):
        return " ".join(f"{prefix}{index}" for index in range(n_words))

    texts = [
        build_text("a", 100),
        build_text("a", 80),
        build_text("b", 100),
        build_text("b", 79),
    ]
    assert as_tuples(
        near_duplicates(documents(spark, texts), MinHash(shingle_words=1)),
        "doc_id",
        "component_id",
    ) == [(0, 0), (1, 0), (2, 2), (3, 3)]


def test_null_and_duplicate_ids(spark):
    first = generate_text(1, 100)
    second = generate_text(2, 100)
    rows = [
        (None, first),
        (3, first + " end"),
        (5, first),
        (5, first),
        (5, second),
        (7, second + " end"),
        (8, None),
        (9, None),
    ]
    assert as_tuples(
        near_duplicates(documents(spark, rows)), "doc_id", "component_id", "kept"
    ) == [
        (None, None, True),
        (3, 3, True),
        *[(5, 3, False)] * 3,
        (7, 3, False),
        (8, 8, True),
        (9, 9, True),
    ]


def test_shared_id_merges_exact_duplicate_groups(spark):
    first = generate_text(1, 100)
    second = generate_text(2, 100)
    rows = [(1, first), (2, second), (5, first), (5, second), (7, second)]
    assert as_tuples(
        near_duplicates(documents(spark, rows)), "doc_id", "component_id"
    ) == [(doc_id, 1) for doc_id, _ in rows]


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()


def test_minhash_agreement_is_binomial_in_jaccard_similarity():
    texts = [
        " ".join(f"{pair}w{word}" for word in range(size))
        for pair in range(400)
        for size in (100, 80)
    ]
    shingle_sets = ShingleSets(Texts.of(pa.array(texts)), 1)
    signature_matrix = signatures(shingle_sets.hashes(), shingle_sets.offsets, 252)
    agreement = (signature_matrix[::2] == signature_matrix[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.005)
    assert agreement.std() == pytest.approx(np.sqrt(0.8 * 0.2 / 252), rel=0.15)


def test_star_components_handles_long_path_and_high_degree_node(spark):
    path = random.Random(5).sample(range(-100, 100), 60)
    edges = [
        *zip(path, path[1:]),
        *[(1000, leaf) for leaf in range(900, 1100)],
        (500, 501),
        (501, 500),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = star_components(
        local_table(spark, [*edges, (None, 7), (2000, 2000)], "a long, b long")
    )
    assert as_tuples(components_df, "node", "root") == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
