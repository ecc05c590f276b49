"""Predefined queries that apply each operator to the ``documents`` table of a dataset directory.

Where a query can be expressed in plain SQL, a DuckDB reference query is defined next to it, and the tests check that
their results match.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylens.llm.decontamination import find_contamination
from vacancylens.llm.encoding import tokenizer_path
from vacancylens.llm.language_model import score_texts, train_language_model
from vacancylens.llm.license_scan import scan_licenses
from vacancylens.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES
from vacancylens.llm.minhash import MinHash
from vacancylens.llm.near_duplicates import near_duplicates
from vacancylens.llm.quality_classifier import classify_quality
from vacancylens.llm.quality_rules import apply_quality_rules
from vacancylens.llm.repeated_passages import remove_repeated_passages
from vacancylens.llm.segmentation import encode_pieces
from vacancylens.llm.token_counts import count_tokens
from vacancylens.llm.token_files import read_token_files, write_token_files
from vacancylens.operators.materialize import repartition_small_scan
from vacancylens.sources.dataset import table_path
from vacancylens.sources.files import create_work_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_NORMALIZED_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents (doc_id, text, lang)``, ``labels (doc_id, quality)`` or ``benchmark (item_id, text)``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, holding out a third of the labels for evaluation."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out(3))
    return classify_quality(_read_documents(spark, data_dir), train_labels).select(
        "doc_id",
        _is_held_out(3),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the quality rules, using cutoffs calibrated for its language."""
    results = apply_quality_rules(
        _read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    return results.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "false_rejection_bound",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document. The ``base`` columns describe matches on a licence name alone."""
    scanned = scan_licenses(
        _read_documents(spark, data_dir), (*NAME_TEMPLATES, *NOTICE_TEMPLATES)
    )
    return scanned.withColumn(
        "names", F.filter("matches", lambda match: match.template < len(NAME_TEMPLATES))
    ).select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min("names.word").alias("first_word"),
        F.array_max("names.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("names.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i:i + 1] FOR i IN range(1, greatest(len(words), 2))]) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 80 * (x.n_shingles + y.n_shingles - n)),
reach AS (SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using two-word shingles."""
    return near_duplicates(_read_documents(spark, data_dir), MinHash(shingle_words=2))


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, length and checksum."""
    output_dir = create_work_folder(spark, "token-files")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_path(BYTE_TOKENIZER),
        output_dir,
    )
    tokenized_docs = read_token_files(spark, output_dir, packed=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the SentencePiece tokens in each document."""
    return count_tokens(_read_documents(spark, data_dir), tokenizer_path(PIECE_MODEL))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-probability under a language model trained on four fifths of the corpus."""
    docs = _read_documents(spark, data_dir)
    model = train_language_model(docs.filter(~_is_held_out(5)))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    scores = score_texts(docs, model)
    return scores.select(
        "doc_id",
        _is_held_out(5),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def repeated_passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte passages, and hash the text left after removing them.

    Fifty words are often shorter than 400 bytes, so ``n_word_run_bytes`` also counts the bytes in repeated passages of
    over 50 words, whether or not they were removed.
    """
    word_run_bytes = F.aggregate(
        "word_spans", F.lit(0), lambda acc, span: acc + (span["stop"] - span["start"])
    )
    return remove_repeated_passages(
        _read_documents(spark, data_dir), n_words=51, keep_word_runs=True
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        word_run_bytes.cast("long").alias("n_word_run_bytes"),
    )


BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_NORMALIZED_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, unnest([words[i:i + 12] FOR i IN range(1, greatest(len(words) - 11, 2))]) AS passage
    FROM items WHERE len(words) > 0),
passages AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM texts, (SELECT DISTINCT len(passage) AS width FROM windows)),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + len(passage))) AS word
    FROM passages JOIN windows USING (passage))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, and hash the ids of the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four best SentencePiece segmentations, and whether the best round-trips to the text."""
    return encode_pieces(
        _read_documents(spark, data_dir),
        tokenizer_path(PIECE_MODEL),
        check_round_trip=True,
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_corpus_table(spark, data_dir, "documents"))


def _is_held_out(n_folds: int) -> Column:
    """Flag one of ``n_folds`` folds as the holdout, using only a hash of the id. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(1)
        .alias("held_out")
    )
