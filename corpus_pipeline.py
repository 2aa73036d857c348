"""From raw documents to packed training sequences.

`STAGES` names the steps in order. Each takes the session, its predecessor's documents and
the folder of tables (for labels and benchmark items), and returns a DataFrame; all but the
last return documents with the columns they came with. `run` writes every stage's result
and starts the next one from the written rows, so a lost executor repeats one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfold.llm.decontamination import remove_contaminated
from chainfold.llm.packing import pack_documents
from chainfold.llm.personal_data import redact_personal_data
from chainfold.llm.quality import judge
from chainfold.llm.queries import table, tokenizer_file
from chainfold.llm.simhash import drop_near_duplicates
from chainfold.sources.store import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the base and the risk-controlled quality rules."""
    judged = judge(docs.select(F.struct("*").alias("doc"), "doc_id", "text", "lang"), table(spark, root, "labels"))
    return judged.where("kept").select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs, shingle=3, distance=3)


def remove_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return remove_contaminated(docs, table(spark, root, "benchmark"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with personal data replaced by its kind, and lengths that fit the new texts."""
    redacted = redact_personal_data(docs)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sequences of 1024 ids, one row for each document's piece."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", remove_benchmark),
    ("personal data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under `root`, each written before the next reads it."""
    work = new_run_dir(spark, "corpus")
    result = table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, result, root).write.parquet(f"{work}/{number}")
        result = spark.read.parquet(f"{work}/{number}")
    return result
