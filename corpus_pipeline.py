"""Training corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve the input columns, regardless of their names, and pass
null values through. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylens.llm.decontamination import find_contamination
from vacancylens.llm.encoding import tokenizer_path
from vacancylens.llm.near_duplicates import near_duplicates
from vacancylens.llm.quality_rules import apply_quality_rules
from vacancylens.llm.queries import PIECE_MODEL, read_corpus_table
from vacancylens.llm.repeated_passages import remove_repeated_passages
from vacancylens.llm.segmentation import encode_pieces
from vacancylens.llm.tasks import row_key
from vacancylens.llm.workspace import scratch_tables, store_result
from vacancylens.operators.materialize import broadcast_if_small, repartition_small_scan


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all those with null or empty text."""
    quality_df = apply_quality_rules(
        repartition_small_scan(docs), read_corpus_table(spark, sf_dir, "labels")
    )
    return _exclude_rejected(docs, quality_df.filter(~F.col("kept")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, breaking ties by ascending text.

    Rows with a null ``doc_id`` cannot be assigned to a group and are dropped.
    """
    retained_ids_df = (
        near_duplicates(repartition_small_scan(docs)).filter("kept").select("doc_id")
    )
    retained_df = docs.select("doc_id", F.struct("*").alias("row")).join(
        retained_ids_df, "doc_id", "left_semi"
    )
    min_text_row = F.min_by("row", F.coalesce("row.text", F.lit("")))
    return retained_df.groupBy("doc_id").agg(min_text_row.alias("row")).select("row.*")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 400 bytes or more than 50 words, and drop documents left empty.

    Both thresholds are needed: 50 words of prose are often under 400 bytes, and some scripts have no spaces.
    ``n_chars`` is recomputed.
    """
    packed_df = repartition_small_scan(docs).select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    deduped_df = remove_repeated_passages(
        packed_df, whole_characters=True, carry=["row"], n_words=51
    )
    deduped_df = deduped_df.filter(F.octet_length("kept") > 0)
    docs = deduped_df.select(
        F.col("row").withField("text", F.col("kept").cast("string")).alias("row")
    ).select("row.*")
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap benchmark items. Documents with no words are kept."""
    overlap_df = find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return _exclude_rejected(docs, overlap_df.filter("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each ``doc_id`` with its SentencePiece ids and next-best segmentations. Empty text yields no tokens."""
    return encode_pieces(repartition_small_scan(docs), tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return store_result(final_stage(spark, docs, sf_dir), "corpus")


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join against rejected rows. The join key covers id and text, so duplicates are kept or dropped together."""
    keyed_df = docs.select(row_key(), F.struct("*").alias("row"))
    return keyed_df.join(
        broadcast_if_small(rejected_df.select("key")), "key", "left_anti"
    ).select("row.*")
