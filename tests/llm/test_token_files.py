"""Tests for token files against per-document encoding with the tokenizers library."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, as_tuples, documents
from vacancylens.llm.encoding import TextEncoder, read_tokenizer, tokenizer_path
from vacancylens.llm.queries import BYTE_TOKENIZER
from vacancylens.llm.token_files import read_token_files, write_token_files
from vacancylens.llm.words import Texts, WordCache


def reference_token_ids(texts, tokenizer_name=BYTE_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name):
    rng = random.Random(9)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\x85",
        "\x1c",
        "'s",
        "'",
        "ll",
        "é",
        "7",
        "!",
        ".",
        "word",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    ids, offsets = TextEncoder(read_tokenizer(tokenizer_path(name)).decode()).encode(
        Texts.of(pa.array(texts))
    )
    assert [
        sequence.tolist() for sequence in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(texts, name)


def test_cache_returns_correct_values_when_full():
    cache = WordCache(
        lambda words: pa.array([int(word) for word in words.to_pylist()], pa.int64()),
        max_bytes=600,
    )
    for start in range(0, 100, 7):
        numbers = list(range(start, start + 20))
        assert (
            cache.lookup(
                pa.array([b"%d" % number for number in numbers], pa.large_binary())
            ).to_pylist()
            == numbers
        )


@pytest.mark.parametrize("end_id, dtype", [(0, "<u2"), (70_000, "<u4")])
def test_shards_store_corpus_sorted_by_doc_id(spark, tmp_path, end_id, dtype):
    rows = [
        (None, "no id"),
        (-5, "first"),
        (-5, "first"),
        (-5, "second"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    output_dir = tmp_path / "a corpus%20"
    write_token_files(
        documents(spark, rows[::-1]),
        tokenizer_path(BYTE_TOKENIZER),
        str(output_dir),
        end_id,
    )
    (output_dir / "000000-lost-attempt.tokens").write_bytes(b"left by a task that died")

    expected = [[*ids, end_id] for ids in reference_token_ids(text for _, text in rows)]
    start_offsets = np.cumsum([0, *map(len, expected)]).tolist()
    assert as_tuples(
        read_token_files(spark, str(output_dir)), "start", "doc_id", "n_tokens", "ids"
    ) == [
        (start, doc_id, len(ids), ids)
        for start, (doc_id, _), ids in zip(start_offsets, rows, expected)
    ]
    packed_rows = as_tuples(
        read_token_files(spark, str(output_dir), packed=True), "start", "ids"
    )
    assert [ids for _, ids in packed_rows] == [
        np.array(ids, "<u4").tobytes() for ids in expected
    ]

    shards = spark.read.parquet(str(output_dir / "manifest")).orderBy("shard").collect()
    token_arrays = [
        np.memmap(output_dir / f"{shard.name}.tokens", dtype, "r") for shard in shards
    ]
    end_offsets = [
        shard.base + np.memmap(output_dir / f"{shard.name}.offsets", "<u8", "r")[1:]
        for shard in shards
    ]
    assert len(shards) > 1
    assert (
        np.concatenate(token_arrays).tolist() == sum(expected, [])
        and np.concatenate(end_offsets).tolist() == start_offsets[1:]
    )


def test_empty_corpus_round_trips_and_is_not_overwritten(spark, tmp_path):
    write_token_files(
        documents(spark, []), tokenizer_path(BYTE_TOKENIZER), str(tmp_path)
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, ["text"]), tokenizer_path(BYTE_TOKENIZER), str(tmp_path)
        )
