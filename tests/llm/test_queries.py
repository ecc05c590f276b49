"""Tests for the corpus queries against their reference SQL, plus end-to-end pipeline tests."""

import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparison import assert_same_table
from tests.llm.corpus import EDGE_CASE_TEXTS, as_tuples, documents, generate_text
from vacancylens.llm import queries
from vacancylens.llm.encoding import tokenizer_path
from vacancylens.llm.segmentation import decode_pieces
from vacancylens.llm.workspace import store_result
from vacancylens.operators.materialize import local_table

BENCHMARK_ITEM = generate_text("item", 30)


def write_dataset(spark, dataset_dir, rows):
    documents(spark, rows).write.parquet(str(dataset_dir / "documents.parquet"))
    local_table(spark, [], "doc_id long, quality int").write.parquet(
        str(dataset_dir / "labels.parquet")
    )
    local_table(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(dataset_dir / "benchmark.parquet"))
    return str(dataset_dir)


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(
            queries.near_duplicate_groups,
            queries.NEAR_DUPLICATE_GROUPS_SQL,
            id="near_duplicate_groups",
        ),
        pytest.param(
            queries.benchmark_overlap,
            queries.BENCHMARK_OVERLAP_SQL,
            id="benchmark_overlap",
        ),
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        assert_same_table(
            query(spark, data_dir).toArrow(), pa.table(connection.sql(statement))
        )


def test_token_queries_match_reference_tokenizer_and_each_other(spark, data_root):
    dataset_dir = str(data_root / "sf0.001")
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))
    rows = as_tuples(
        queries.read_corpus_table(spark, dataset_dir, "documents"), "doc_id", "text"
    )
    assert as_tuples(
        queries.token_file_checksums(spark, dataset_dir), "doc_id", "ids_crc32"
    ) == [
        (doc_id, zlib.crc32(np.array([*tokenizer.encode(text).ids, 0], "<u4")))
        for doc_id, text in rows
    ]
    assert as_tuples(
        queries.piece_segmentations(spark, dataset_dir),
        "doc_id",
        "n_tokens",
        "round_trips",
    ) == as_tuples(
        queries.token_counts(spark, dataset_dir), "doc_id", "n_tokens", F.lit(True)
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean, duplicated, passage, left, right, before, after = (
        generate_text(seed, 200) for seed in range(7)
    )
    short_passage = " ".join(f"w{i}" for i in range(51))
    dataset_dir = write_dataset(
        spark,
        tmp_path,
        [
            (1, clean),
            (2, "too short"),
            (3, None),
            (4, duplicated),
            (4, duplicated),
            (5, duplicated + " again"),
            (None, generate_text(9, 50)),
            (6, f"{left}<{passage}>"),
            (7, f"[{passage}]{right}"),
            (8, f"{generate_text(8, 100)} {BENCHMARK_ITEM}"),
            (9, f"{before} {short_passage}"),
            (10, f"{short_passage} {after}"),
        ],
    )
    corpus_df = decode_pieces(
        corpus_pipeline.run(spark, dataset_dir), tokenizer_path(queries.PIECE_MODEL)
    )
    assert as_tuples(corpus_df, "doc_id", "text") == [
        (1, clean),
        (4, duplicated),
        (6, f"{left}<>"),
        (7, f"[]{right}"),
        (9, f"{before} "),
        (10, f" {after}"),
    ]


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", [None, 8, 9, 10, 10]),
        ("near_duplicates", [0, 1, 2, 3, 4, 5, 6, 7, 8, 10]),
        ("repeated_passages", [None, 2, 3, 4, 5]),
        ("decontamination", [*range(11), 10]),
    ],
)
def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tmp_path, name, kept):
    dataset_dir = write_dataset(
        spark,
        tmp_path,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (10, EDGE_CASE_TEXTS[10]),
            (None, BENCHMARK_ITEM),
        ],
    )
    docs_df = queries.read_corpus_table(spark, dataset_dir, "documents")
    result_df = store_result(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, dataset_dir), "stage"
    )
    assert result_df.dtypes == docs_df.dtypes
    assert as_tuples(result_df, "doc_id", "key", "row", "kept") == [
        (doc_id, "extra", "extra", "extra") for doc_id in kept
    ]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_dataset(spark, tmp_path, [])).isEmpty()
