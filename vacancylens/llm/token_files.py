"""Store a tokenized corpus as flat binary files that a trainer can memory-map.

A folder holds one shard per ``doc_id`` range and a ``manifest`` table that lists the shards in order. Each shard
consists of three headerless little-endian arrays:

- ``NAME.tokens``: the concatenated token ids of its documents, as uint16 if the vocabulary fits, otherwise uint32.
- ``NAME.offsets``: each document's start offset in the shard, followed by the final end offset, as uint64.
- ``NAME.doc_ids``: the non-null document ids, as int64. Documents with a null id come first in the shard.

The manifest records each shard's ``base``, the total token count of all preceding shards. Every task attempt writes
under a unique name, and only the manifest commits a shard, so failed or retried tasks cannot corrupt the corpus.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vacancylens.llm.arrays import binary_array, slices_by_weight, list_array
from vacancylens.llm.encoding import TextEncoder, read_tokenizer
from vacancylens.llm.tasks import Columns, map_batches, text_batches, text_bytes
from vacancylens.llm.workspace import SHUFFLE_CLEANUP_CONF
from vacancylens.session import default_settings
from vacancylens.sources.files import exists, join_path, make_folder, qualify_path

_SHARD_SCHEMA = "shard int, name string, token_bytes int, n_docs long, n_tokens long"
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    eos_id: int = 0,
    docs_per_shard: int = 10_000,
) -> None:
    """Tokenize each text with a ``tokenizers`` file, append ``eos_id``, and write shards ordered by ``doc_id``.

    An empty text produces only the EOS token. Rows with a null id come first, and rows with duplicate ids are all
    written, ordered by text. Raises ``FileExistsError`` if the folder already contains a corpus.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_path).decode()
    folder = qualify_path(spark, folder)
    if exists(spark, join_path(folder, "manifest")):
        raise FileExistsError(f"{folder} already holds token files")
    make_folder(spark, folder)

    def write_partition(batches):
        if first_batch := next(batches, None):
            yield _write_shard(
                chain([first_batch], batches),
                TextEncoder(tokenizer_json),
                folder,
                eos_id,
            )

    n_shards = max(
        math.ceil(docs.count() / docs_per_shard), spark.sparkContext.defaultParallelism
    )
    text_df = docs.select(F.col("doc_id").cast("long"), text_bytes())
    sorted_df = text_df.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    shards = map_batches(sorted_df, write_partition, _SHARD_SCHEMA)
    base_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    with default_settings(spark, SHUFFLE_CLEANUP_CONF):
        shards.withColumn("base", base_offset).write.parquet(
            join_path(folder, "manifest")
        )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` per document, where ``start`` is its token offset in the corpus.

    ``ids`` is an array, or a binary value of little-endian uint32 ids if ``packed`` is true.
    """
    folder = qualify_path(spark, folder)
    manifest = spark.read.parquet(join_path(folder, "manifest"))

    def read_partition(batches):
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(shard, folder, packed)

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<long>'}"
    return map_batches(
        manifest.repartition(max(manifest.count(), 1)), read_partition, schema
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, folder: str, eos_id: int
) -> Columns:
    shard = TaskContext.get().partitionId()
    name = f"{shard:06d}-{uuid.uuid4().hex}"
    token_bytes = 2 if max(encoder.largest_id, eos_id) < 1 << 16 else 4
    filesystem, path = _resolve_filesystem(join_path(folder, name))
    n_docs = n_tokens = 0
    with ExitStack() as stack:
        tokens_file, offsets_file, doc_ids_file = (
            stack.enter_context(filesystem.open_output_stream(f"{path}.{ext}"))
            for ext in ("tokens", "offsets", "doc_ids")
        )
        offsets_file.write(np.zeros(1, "<u8").tobytes())
        for batch, texts in text_batches(batches):
            ids, bounds = encoder.encode(texts)
            tokens_file.write(
                np.insert(ids.astype(f"<u{token_bytes}"), bounds[1:], eos_id).tobytes()
            )
            offsets_file.write(
                (n_tokens + bounds + np.arange(len(bounds)))[1:].astype("<u8").tobytes()
            )
            doc_ids_file.write(
                batch["doc_id"].drop_null().to_numpy().astype("<i8").tobytes()
            )
            n_docs, n_tokens = n_docs + len(batch), n_tokens + len(ids) + len(batch)
    return {
        "shard": [shard],
        "name": [name],
        "token_bytes": [token_bytes],
        "n_docs": [n_docs],
        "n_tokens": [n_tokens],
    }


def _read_shard(shard: dict, folder: str, packed: bool) -> Iterator[Columns]:
    """Read a shard in batches, memory-mapping files on mounted file systems and using range reads elsewhere."""
    filesystem, path = _resolve_filesystem(join_path(folder, shard["name"]))
    open_file = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    with open_file(f"{path}.offsets") as offsets_file, open_file(
        f"{path}.doc_ids"
    ) as doc_ids_file:
        offsets = np.frombuffer(offsets_file.read(), "<u8").astype(np.int64)
        non_null_ids = pa.array(np.frombuffer(doc_ids_file.read(), "<i8"))
    doc_ids = pa.concat_arrays(
        [pa.nulls(shard["n_docs"] - len(non_null_ids), pa.int64()), non_null_ids]
    )
    lengths = np.diff(offsets)

    with open_file(f"{path}.tokens") as tokens_file:
        for rows in slices_by_weight(lengths, _TOKENS_PER_BATCH):
            bounds, token_bytes = (
                offsets[rows.start : rows.stop + 1] - offsets[rows.start],
                shard["token_bytes"],
            )
            ids = np.frombuffer(
                tokens_file.read_buffer(token_bytes * bounds[-1]),
                f"<u{token_bytes}",
                bounds[-1],
            ).astype("<u4")
            yield {
                "doc_id": doc_ids[rows],
                "start": shard["base"] + offsets[rows],
                "n_tokens": lengths[rows],
                "ids": (
                    binary_array(ids.view(np.uint8), 4 * bounds)
                    if packed
                    else list_array(ids, bounds)
                ),
            }


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI (unescaped, with the ``s3a`` scheme for S3)."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
