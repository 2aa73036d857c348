"""The corpus operators over a folder of tables, with production parameters.

Every function takes a session and the folder holding `documents` (and `labels` and
`benchmark`, where needed) as Parquet, and covers all documents and their whole texts.
Tokenizer files are taken from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfold.llm.decontamination import find_contamination
from chainfold.llm.fill_in_middle import fill_in_middle, restored
from chainfold.llm.lines import without_repeated_lines
from chainfold.llm.packing import pack_documents
from chainfold.llm.personal_data import BASE_KINDS, find_personal_data
from chainfold.llm.quality import judge
from chainfold.llm.sharding import hilbert_shards
from chainfold.llm.simhash import near_duplicates
from chainfold.llm.token_counts import count_tokens
from chainfold.llm.token_files import read_token_files, write_token_files
from chainfold.llm.toxicity import score_toxicity
from chainfold.sources.store import new_run_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 ids: one row for each piece."""
    pieces = pack_documents(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def encoded_token_files(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as entropy-coded token files and read back: a digest of each."""
    path = new_run_dir(spark, "token-files")
    write_token_files(table(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    docs = read_token_files(spark, path)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return docs.select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    counted = count_tokens(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), limit=2048)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all documents: 3-word shingles, up to 3 differing bits."""
    return near_duplicates(table(spark, root, "documents"), shingle=3, distance=3)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and the verdict of the base and the risk-controlled quality rules for all documents."""
    judged = judge(table(spark, root, "documents"), table(spark, root, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that benchmark passages cover, and a digest of the items they are from."""
    found = find_contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.size("items") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents: counts and a digest of the base kinds, and every span."""
    found = find_personal_data(table(spark, root, "documents"))

    def written(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")

    def how_many(kind: str):
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(how_many, BASE_KINDS)
    return found.select("doc_id", *counts, F.sha2(written("base_spans"), 256).alias("base_sha256"), written("spans").alias("spans"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learned from labels outside the held-out quarter."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = score_toxicity(table(spark, root, "documents"), table(spark, root, "labels").where(~held_out))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def curve_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of equally many rows, near each other in size, source, language and id."""
    placed = hilbert_shards(table(spark, root, "documents"), 24, ["size", "source", "lang", "doc_id"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def middles_to_fill(spark: SparkSession, root: str) -> DataFrame:
    """All documents rearranged for filling in the middle: form, lengths and digests of the output and of the text restored from it."""
    made = fill_in_middle(table(spark, root, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without lines that an earlier document has: lines before, lines dropped and a digest of the rest."""
    kept = without_repeated_lines(table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
