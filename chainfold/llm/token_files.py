"""Token files: a corpus as entropy-coded ids in ascending document order.

`write_token_files` leaves three things under a path:

* `frequencies`: the one static frequency table (id, freq) that all blocks share;
* `blocks`: Parquet rows, each an independently decodable block of whole documents with
  their ids' lengths, lane states, checkpoints and a checksum;
* `staged`: the ids in input order, which the frequencies are counted from.

Blocks lie in files by document id, so files, and blocks within them, can be decoded in
parallel; a reader needs a block and the table, nothing before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainfold.llm import ans
from chainfold.llm.batches import add_columns, map_rows
from chainfold.llm.tokens import as_bytes, encoder

#: A block is closed by the document that brings it to this many ids.
BLOCK_IDS = 1 << 19
BLOCK = (
    "file int, block int, first long, doc_ids array<bigint>, lengths array<bigint>, n_ids long, lanes int, "
    "words binary, states binary, places binary, checksum long"
)


@lru_cache(maxsize=1)
def codecs() -> tuple:
    return zstandard.ZstdCompressor(1), zstandard.ZstdDecompressor()


def squeeze(ids: bytes) -> bytes:
    """32-bit ids with equal-rank bytes side by side, compressed: small ids take little space."""
    return codecs()[0].compress(np.frombuffer(ids, np.uint8).reshape(-1, 4).T.tobytes())


def unsqueeze(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(codecs()[1].decompress(packed), np.uint8).reshape(4, -1)
    ids = np.empty(planes.shape[1], "<u4")
    parts = ids.view(np.uint8).reshape(-1, 4)
    for k in range(4):
        parts[:, k] = planes[k]
    return ids


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of every document's whole text, each followed by `end_id`, under `path`.

    `docs` needs `doc_id` (long) and `text`. A null or empty text is the end id alone.
    Repeated rows are repeated documents; null ids come first; other columns are ignored.
    """
    spark, end = docs.sparkSession, as_bytes([end_id])
    staged = add_columns(
        docs.select("doc_id", "text"), ["text"],
        lambda text: (None, squeeze(encoder(tokenizer).encode(text) + end)), "text string, ids binary",
    ).drop("text")
    staged.write.parquet(f"{path}/staged")
    staged = spark.read.parquet(f"{path}/staged")
    counts = map_rows(staged.select("ids"), count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    found = {r.id: r.n for r in counts.collect()}  # at most one row for each id of the vocabulary
    freq = ans.scaled(np.array([found.get(i, 0) for i in range(max(found, default=-1) + 1)], np.int64))
    rows = pa.table({"id": np.arange(len(freq)), "freq": freq.astype(np.int64)})
    spark.createDataFrame(rows).coalesce(1).write.parquet(f"{path}/frequencies")
    shared = freq.tobytes()
    ordered = staged.withColumn("tie", F.crc32("ids"))
    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    map_rows(ordered.select("doc_id", "ids"), lambda rows: blocks(rows, shared), BLOCK).write.parquet(f"{path}/blocks")


def count_ids(rows: Iterator[tuple]) -> Iterator[tuple]:
    counts = np.zeros(0, np.int64)
    while some := [unsqueeze(ids) for (ids,) in islice(rows, 500)]:
        more = np.bincount(np.concatenate(some))
        if len(more) > len(counts):
            counts = np.pad(counts, (0, len(more) - len(counts)))
        counts[: len(more)] += more
    for i in np.flatnonzero(counts):
        yield int(i), int(counts[i])


@lru_cache(maxsize=2)
def shared_table(freq: bytes) -> ans.Table:
    return ans.table(np.frombuffer(freq, np.uint64))


def blocks(rows: Iterator[tuple], freq: bytes) -> Iterator[tuple]:
    """Blocks of a partition's documents, in the order they come."""
    table, file = shared_table(freq), TaskContext.get().partitionId()
    number, first, held, size = 0, 0, [], 0

    def close() -> tuple:
        b = ans.encode(np.concatenate([ids for _, ids in held]), table)
        return (
            file, number, first, [d for d, _ in held], [len(ids) for _, ids in held], size, b["lanes"],
            b["words"], b["states"], b["places"], b["checksum"],
        )

    for doc_id, packed in rows:
        held.append((doc_id, unsqueeze(packed)))
        size += len(held[-1][1])
        if size >= BLOCK_IDS:
            yield close()
            number, first, held, size = number + 1, first + size, [], 0
    if held:
        yield close()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document's `doc_id`, `start` (ids of all documents before it) and `ids`.

    `ids` are little-endian unsigned 32-bit, with the end id last.
    """
    stored = spark.read.parquet(f"{path}/blocks")
    # the table has a row for each id of the vocabulary
    freq = spark.read.parquet(f"{path}/frequencies").toArrow().sort_by("id")["freq"]
    shared = freq.to_numpy().astype(np.uint64).tobytes()
    files = stored.groupBy("file").agg(F.sum("n_ids").alias("n"))
    before = files.select(
        "file", F.coalesce(F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base")
    )
    placed = stored.join(F.broadcast(before), "file")  # one row for each file
    fields = ["n_ids", "lanes", "words", "states", "places", "checksum"]

    def documents(rows: Iterator[tuple]) -> Iterator[tuple]:
        for start, doc_ids, lengths, *block in rows:
            ids = ans.decode(dict(zip(fields, block)), shared_table(shared))
            at = 0
            for doc_id, n in zip(doc_ids, lengths):
                yield doc_id, start + at, ids[at : at + n].astype("<u4").tobytes()
                at += n

    placed = placed.select((F.col("base") + F.col("first")).alias("start"), "doc_ids", "lengths", *fields)
    return map_rows(placed, documents, "doc_id long, start long, ids binary")
