"""Token ids of a corpus as flat binary files that readers can map into memory.

A folder holds one pair of files for each shard, and a table of the shards:

* ``*.tokens``: ids of the shard's documents end to end, little-endian
  unsigned integers of 2 bytes when the vocabulary fits, else 4;
* ``*.documents``: little-endian 64-bit integers, two for each document: its
  id, and where it ends within the shard;
* ``shards``: Parquet, one row a shard in document order: file names, counts,
  and ``base``, the ids of all shards before it (their prefix sum).

A document starts at its shard's base plus the end of the document before it.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertlake.session import ship_package

from .encoding import WordEncoder, shared_encoder, tokenizer_text
from .words import raw_texts

# Stands for a null document id in the files.
NO_ID = -(1 << 63)
SHARDS = "shard int, width int, documents long, tokens long, name string"


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int | None = None,
    id_column: str = "doc_id", text_column: str = "text",
) -> int:
    """Encode every document and write the ids in ascending order of document id.

    Args:
        folder: URI of a folder all executors and readers share.
        end_id: id put after each document, if any.

    Null texts are empty documents; null ids come first; repeated ids are
    kept, ordered by their text's hash. Each task writes its own shard under a
    name of its own, and only shards of finished tasks are listed, so lost and
    repeated tasks leave a whole result. Returns the number of ids written.
    """
    spark = docs.sparkSession
    ship_package(spark)
    content = spark.sparkContext.broadcast(tokenizer_text(tokenizer_path))
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(WordEncoder, content.value)
        shard, ends, ids, at = TaskContext.get().partitionId(), [], [], 0
        name = f"{shard:06d}-{uuid.uuid4().hex}"
        store, path = fs.FileSystem.from_uri(folder)
        last = b"" if end_id is None else np.array([end_id], encoder.dtype).tobytes()
        out = None
        for batch in batches:
            out = out or store.open_output_stream(f"{path}/{name}.tokens")
            for key, text in zip(batch.column(0).to_pylist(), raw_texts(batch.column(1))):
                own = encoder.encode(text)
                out.write(own)
                out.write(last)
                at += len(own) + bool(last)
                ids.append(NO_ID if key is None else key)
                ends.append(at)
        if out is None:
            return
        out.close()
        with store.open_output_stream(f"{path}/{name}.documents") as index:
            index.write(np.array([ids, ends], "<i8").T.tobytes())
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard, "width": encoder.dtype.itemsize, "documents": len(ids), "tokens": at, "name": name}],
            pa.schema([("shard", pa.int32()), ("width", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64()), ("name", pa.string())]),
        )

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    shards = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, SHARDS).collect()
    base, listed = 0, []
    for row in sorted(shards):
        listed.append((*row, base))
        base += row.tokens
    spark.createDataFrame(listed, f"{SHARDS}, base long").coalesce(1).write.parquet(f"{folder}/shards")
    return base


def _mapped(folder: str, name: str, dtype: str) -> np.ndarray:
    """A file's numbers: mapped into memory where the store is a file system, else read."""
    store, path = fs.FileSystem.from_uri(f"{folder}/{name}")
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r") if store.get_file_info(path).size else np.empty(0, dtype)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian unsigned
    32-bit integers). A folder written from no documents gives no rows."""
    ship_package(spark)
    shards = spark.read.parquet(f"{folder}/shards")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                ids = _mapped(folder, f"{shard['name']}.tokens", f"<u{shard['width']}")
                keys, ends = _mapped(folder, f"{shard['name']}.documents", "<i8").reshape(-1, 2).T
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, mask=keys == NO_ID), pa.array(starts + shard["base"]), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    many = max(1, shards.count())
    return shards.repartition(many).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
