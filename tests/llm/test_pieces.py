"""Tests for token counts and segmentations against SentencePiece's unigram encoder and brute-force enumeration."""

import random
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_tuples,
    index_by_doc_id,
    documents,
    generate_text,
)
from vacancylens.llm.encoding import read_tokenizer, tokenizer_path
from vacancylens.llm.piece_lattice import PieceModel
from vacancylens.llm.queries import PIECE_MODEL
from vacancylens.llm.segmentation import apply_edits, decode_pieces, encode_pieces
from vacancylens.llm.token_counts import count_tokens
from vacancylens.operators.materialize import local_table

# Synthetic vocabulary in which many segmentations have tied scores. 'c' appears only inside a longer piece.
TIED_PIECE_SCORES = {
    "▁": -1,
    "a": -1,
    "b": -2,
    "aa": -2,
    "ab": -3,
    "ba": -2,
    "▁a": -2,
    "aab": -4,
    "▁▁": -2,
    "bc": -3,
}


def field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def build_unigram_model_proto(scores, byte_fallback):
    """Build a whitespace-preserving SentencePiece unigram model, serialized in protobuf wire format."""
    normal, unknown, control, byte = 1, 2, 3, 6
    pieces = [("<unk>", 0, unknown), ("<s>", 0, control), ("</s>", 0, control)]
    pieces += [(f"<0x{value:02X}>", 0, byte) for value in range(256 * byte_fallback)]
    pieces += [(piece, score, normal) for piece, score in scores.items()]
    entries = [
        field(1, piece.encode()) + struct.pack("<BfBB", 0x15, score, 0x18, kind)
        for piece, score, kind in pieces
    ]
    trainer_spec = bytes([0x18, 1, 0x98, 0x02, byte_fallback])
    normalizer_spec = bytes([0x20, 0])
    return (
        b"".join(field(1, entry) for entry in entries)
        + field(2, trainer_spec)
        + field(3, normalizer_spec)
    )


def enumerate_segmentations(text):
    if not text:
        yield ()
    for piece in filter(text.startswith, TIED_PIECE_SCORES):
        yield from (
            (piece, *rest) for rest in enumerate_segmentations(text[len(piece) :])
        )


def with_expanded_alternatives(encoded_df):
    return encoded_df.withColumn(
        "others",
        F.transform(
            "alternatives",
            lambda alternative: apply_edits(F.col("ids"), alternative.edits),
        ),
    )


def assert_matches_sentencepiece(spark, texts, path, processor):
    docs_df = documents(spark, texts)
    counts = index_by_doc_id(count_tokens(docs_df, path))
    encoded = index_by_doc_id(with_expanded_alternatives(encode_pieces(docs_df, path)))
    for doc_id, text in enumerate(texts):
        ids, row = processor.encode(text or ""), encoded[doc_id]
        assert row["ids"] == ids and counts[doc_id]["n_tokens"] == row[
            "n_tokens"
        ] == len(ids)
        assert counts[doc_id]["score"] == row["score"]
        assert all(
            processor.decode(alt_ids) == processor.decode(ids)
            for alt_ids in row["others"]
            if 0 not in alt_ids + ids
        )


@pytest.mark.parametrize(
    "byte_fallback, more", [(True, {}), (False, {}), (False, {"a▁b": -3})]
)
def test_tie_breaking_and_unknown_characters_match_sentencepiece(
    spark, tmp_path, byte_fallback, more
):
    rng = random.Random(10)
    path = tmp_path / "tying.model"
    path.write_bytes(build_unigram_model_proto(TIED_PIECE_SCORES | more, byte_fallback))
    texts = [
        "".join(rng.choices("ab cé東", [9, 5, 3, 1, 1, 1], k=rng.randrange(25)))
        for _ in range(1500)
    ]
    assert_matches_sentencepiece(
        spark,
        [*texts, "a" * 2001],
        str(path),
        SentencePieceProcessor(model_file=str(path)),
    )


def test_ranked_vocabulary_encoding_matches_unigram_model_with_same_scores(spark):
    path = tokenizer_path(PIECE_MODEL)
    model = PieceModel(read_tokenizer(path))
    scores = {
        piece: score
        for piece, score, is_ordinary in zip(
            model.pieces, model.scores, model.is_ordinary
        )
        if is_ordinary
    }
    processor = SentencePieceProcessor(
        model_proto=build_unigram_model_proto(scores, byte_fallback=True)
    )
    assert_matches_sentencepiece(
        spark,
        EDGE_CASE_TEXTS + [generate_text(seed, 200) for seed in range(50)],
        path,
        processor,
    )


@pytest.mark.parametrize("n_best", [1, 6])
def test_n_best_segmentations_match_brute_force(spark, tmp_path, n_best):
    rng = random.Random(11)
    path = tmp_path / "tying.model"
    path.write_bytes(build_unigram_model_proto(TIED_PIECE_SCORES, byte_fallback=False))
    processor = SentencePieceProcessor(model_file=str(path))
    texts = ["".join(rng.choices("ab ", k=rng.randrange(1, 22))) for _ in range(300)]
    encoded = index_by_doc_id(
        with_expanded_alternatives(
            encode_pieces(documents(spark, texts), str(path), n_best)
        )
    )
    for doc_id, text in enumerate(texts):
        path_scores = {
            pieces: sum(map(TIED_PIECE_SCORES.get, pieces))
            for pieces in enumerate_segmentations(processor.normalize(text))
        }
        row = encoded[doc_id]
        segmentations = [
            tuple(processor.id_to_piece(ids)) for ids in (row["ids"], *row["others"])
        ]
        scores = [
            row["score"],
            *(alternative["score"] for alternative in row["alternatives"]),
        ]
        assert (
            scores
            == [path_scores[pieces] for pieces in segmentations]
            == sorted(path_scores.values(), reverse=True)[:n_best]
        )
        assert len(set(segmentations)) == len(segmentations)


def test_encode_decode_round_trips_every_row(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "x")]
    path = tokenizer_path(PIECE_MODEL)
    decoded_df = decode_pieces(encode_pieces(documents(spark, rows), path), path)
    assert Counter(as_tuples(decoded_df, "doc_id", "text")) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_decoding_edge_case_ids_matches_sentencepiece(spark):
    path = tokenizer_path(PIECE_MODEL)
    processor = SentencePieceProcessor(model_file=path)
    id_sequences = [
        [],
        [1, 264, 264, 2],
        [28705, 28705, 264],
        [35, 264],
        [264, 200, 264],
        [264, 0],
    ]
    cases = [
        *((ids, processor.decode(ids)) for ids in id_sequences),
        (None, ""),
        ([264, None, -1, 10**6], processor.decode([264, 0, 0, 0])),
    ]
    input_df = local_table(
        spark,
        [(i, ids, "old") for i, (ids, _) in enumerate(cases)],
        "n int, ids array<int>, text string",
    )
    assert as_tuples(decode_pieces(input_df, path), "n", "text") == [
        (i, text) for i, (_, text) in enumerate(cases)
    ]


def test_empty_table(spark):
    docs_df = documents(spark, [])
    path = tokenizer_path(PIECE_MODEL)
    assert (
        count_tokens(docs_df, path).isEmpty()
        and decode_pieces(encode_pieces(docs_df, path), path).isEmpty()
    )
