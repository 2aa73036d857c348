"""Near-duplicate groups of documents by SimHash fingerprints, linked through pivot tables.

Fingerprints that differ in few bits are linked. Equal ones are one node from the start.
Nodes meet where two of five blocks of bits are equal, which three differing bits always
leave. In such a bucket a table holds every node's Hamming distance to many reference
fingerprints (pivots); by the triangle inequality two nodes can only be linked if no
coordinate differs by more than the limit, and only what survives that is compared bit by
bit. Groups grow node by node from the rows not yet reached, so a bucket yields the links
that connect it, never all pairs of a dense group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainfold.llm.batches import add_columns
from chainfold.sources.store import new_run_dir

BITS = 64
#: Reference fingerprints that distances are kept to.
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 16, np.uint64)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer.

    Words are separated by ASCII white space and lower-cased in ASCII. A bit is set if it is
    set in more than half of the shingles' XXH64 values (seed 42), repeats included. A text
    of fewer words is one shingle; one without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(joined, 42)]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        spans = zip(starts[: len(words) - shingle + 1].tolist(), ends[shingle - 1 :].tolist())
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], 42) for a, b in spans]
    packed = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(packed), 255):  # counts of 255 rows fit a byte
        counts += np.unpackbits(packed[at : at + 255], axis=1).sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def blocks_of(distance: int) -> list[int]:
    """Masks of all pairs of bit blocks, one pair of which `distance` differing bits leave equal."""
    parts = distance + 2
    edges = [BITS * i // parts for i in range(parts + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(masks, 2)]


def links(prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect all fingerprints of a bucket which chains of close pairs connect."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    left = np.arange(len(prints))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            i = reached.pop()
            near = (np.abs(table[left] - table[i]) <= distance).all(axis=1)
            near[near] = np.bitwise_count(prints[left[near]] ^ prints[i]) <= distance
            found, left = left[near], left[~near]
            yield from ((i, j) for j in found)
            reached.extend(found)


def close_links(nodes: DataFrame, distance: int) -> DataFrame:
    """Columns `a`, `b`: fingerprints at `distance` or fewer bits, enough to connect all such."""
    masks = blocks_of(distance)
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.array(*(F.struct(F.lit(i).alias("t"), F.col("print").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(signed)))
    met = nodes.select("print", F.explode(keys).alias("k")).select("k.t", "k.key", "print")
    met = met.repartition("t", "key").sortWithinPartitions("t", "key", "print")
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def batch(t: np.ndarray, key: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        """Links of all buckets of two or more rows in sorted rows that hold whole buckets."""
        new = np.flatnonzero((t[1:] != t[:-1]) | (key[1:] != key[:-1])) + 1
        begins, ends = np.concatenate([[0], new]), np.concatenate([new, [len(t)]])
        several = ends - begins > 1
        a, b = [], []
        for begin, end in zip(begins[several], ends[several]):
            bucket = prints[begin:end]
            for i, j in links(bucket.view(np.uint64), distance):
                a.append(bucket[i])
                b.append(bucket[j])
        return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        for rows in batches:
            if not rows.num_rows:
                continue
            now = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, rows.columns)]
            others = np.flatnonzero((now[0] != now[0][-1]) | (now[1] != now[1][-1]))
            last = others[-1] + 1 if len(others) else 0  # the last bucket may go on in the next batch
            held = [c[last:] for c in now]
            if last:
                yield batch(*(c[:last] for c in now))
        if len(held[0]):
            yield batch(*held)

    return met.withColumn("t", F.col("t").cast("long")).mapInArrow(run, "a long, b long").distinct()


def components(edges: DataFrame, work: str) -> DataFrame:
    """`node`, `root` for every node of `edges` (a, b): the smallest node that links reach.

    Alternates two steps until nothing changes: every node's larger neighbours are tied to
    its smallest neighbour, then its smaller ones are. Each round is written under `work`.
    """
    spark = edges.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    def star(pairs: DataFrame, large: bool) -> DataFrame:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else pairs
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        tied = both.join(least, "a")
        if large:
            return tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        down = tied.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return down.unionByName(least.select("a", F.col("least").alias("b"))).where("a != b").distinct()

    # pairs point from the larger to the smaller node
    pairs = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "pairs-0")
    mark = F.struct(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("hash"))
    before, turn = pairs.select(mark).first(), 0
    while True:
        turn += 1
        pairs = stored(star(star(pairs, True), False), f"pairs-{turn}")
        now = pairs.select(mark).first()
        if now == before:
            break
        before = now
    roots = pairs.select(F.col("b").alias("node")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root"))
    )


def grouped(prints: DataFrame, distance: int, work: str) -> DataFrame:
    """`prints` (row, doc_id, print) with the component's smallest `doc_id` and its first `row`."""
    first = F.struct(F.col("doc_id").isNull().alias("absent"), "doc_id", "row")
    nodes = prints.groupBy("print").agg(F.min(first).alias("first"))
    groups = components(close_links(nodes, distance), work)
    rooted = nodes.join(groups, F.col("print") == F.col("node"), "left")
    rooted = rooted.select("print", "first", F.coalesce("root", "print").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first").alias("least"))
    labels = rooted.join(named, "root").select(
        "print", F.col("least.doc_id").alias("component_id"), F.col("least.row").alias("first_row")
    )
    return prints.join(labels, "print")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """`doc_id`, `fingerprint` (16 hexadecimal digits) and `component_id` of every row.

    Documents whose fingerprints differ in at most `distance` bits are linked; a component
    is what links reach, and its id the smallest `doc_id` in it (null if all are null).
    Null and empty texts have fingerprint zero and are linked like any other. Repeated rows
    stay repeated; columns besides `doc_id` and `text` are ignored.
    """
    work = new_run_dir(docs.sparkSession, "near-duplicates")
    prints = with_prints(docs.select("doc_id", "text"), shingle, "print", "row").drop("text")
    prints.write.parquet(f"{work}/prints")
    found = grouped(docs.sparkSession.read.parquet(f"{work}/prints"), distance, work)
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """`docs` with one row of each near-duplicate component: that of its smallest `doc_id`.

    Of rows that repeat an id one stays, and null ids come last. All columns are kept.
    """
    spark, work = docs.sparkSession, new_run_dir(docs.sparkSession, "near-duplicates")
    taken = {c.lower() for c in docs.columns}
    mark, row = (next(n for k in range(len(taken) + 1) if (n := f"{name}_{k}") not in taken) for name in ("print", "row"))
    with_prints(docs, shingle, mark, row).write.parquet(f"{work}/docs")
    stored = spark.read.parquet(f"{work}/docs")
    prints = stored.select("doc_id", F.col(mark).alias("print"), F.col(row).alias("row"))
    kept = grouped(prints, distance, work).where("row = first_row").select(F.col("row").alias(row))
    return stored.join(kept, row, "left_semi").select(*(stored[f"`{c}`"] for c in docs.columns))


def with_prints(docs: DataFrame, shingle: int, mark: str, row: str) -> DataFrame:
    """`docs` with fingerprints and row numbers, to be written before anything refers to these."""
    printed = add_columns(docs, ["text"], lambda text: (fingerprint(text, shingle),), f"{mark} long")
    return printed.withColumn(row, F.monotonically_increasing_id())
