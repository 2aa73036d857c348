"""Lines that repeat across documents, kept only in the first document that has them.

Lines are compared by a hash of their normalised text, counted by distinct documents and
dropped by position; the remaining runs of lines are joined again. Only hashes, ids and
positions are shuffled for the comparison, and the text once, to meet its dropped positions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainfold.llm.url_lists import stored

BLANKS = " \t\n\v\f\r"
#: Two hashes of 64 bits tell lines apart at any number of lines.
HASH = ("h1", "h2")


def line_key(line: Column) -> Column:
    """A line without blanks at its ends and with the letters A to Z in lower case."""
    line = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(line) == F.char_length(line)  # such a line is lowered much faster
    return F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, string.ascii_uppercase, string.ascii_lowercase))


def without_repeated_lines(docs: DataFrame, min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """`docs` with `n_lines`, `n_dropped` and the remaining text as `kept_text`.

    A line of at least `min_chars` characters that at least `min_documents` documents hold
    stays only in the one with the smallest `doc_id`, there as often as it is written.

    Null and empty texts are one empty line. Rows with the same id are one document. Rows
    without an id do not count as documents and lose every line that is dropped anywhere.
    Columns with the three names are replaced.
    """
    taken = ("n_lines", "n_dropped", "kept_text")
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("doc_id", F.xxhash64("text").alias("version"), F.split(text, "\n").alias("lines"))
    split = split.select("doc_id", "version", F.posexplode("lines").alias("at", "line"))
    keyed = split.withColumn("key", line_key(F.col("line"))).where(F.char_length("key") >= min_chars)
    hashes = F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")
    lines = stored(keyed.select("doc_id", "version", "at", *hashes), "lines")

    # one row for each document of a line first, so that a very common line is never gathered
    holders = lines.where("doc_id is not null").groupBy(*HASH, "doc_id").agg(F.lit(1).alias("one"))
    counted = holders.groupBy(*HASH).agg(F.sum("one").alias("documents"), F.min("doc_id").alias("keeper"))
    # written out: Spark then knows its size, and splits the join for a very common line
    repeated = stored(counted.where(F.col("documents") >= min_documents).drop("documents"), "repeated-lines")
    dropped = lines.join(repeated, [*HASH]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    places = dropped.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("at")).alias("places"))

    names = [c for c in docs.columns if c.lower() not in taken]
    rows = docs.select(F.struct(*names).alias("doc"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("v"), text.alias("body"))
    met = rows.join(places, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("v") == F.col("version")), "left")
    return met.select(
        *(F.col(f"doc.`{c}`") for c in names),
        F.size(F.split("body", "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("places").isNull(), F.col("body")).otherwise(_joined_without(F.split("body", "\n"), F.col("places"))).alias("kept_text"),
    )


def _joined_without(lines: Column, places: Column) -> Column:
    """The lines between the sorted `places`, joined again; each line is copied once."""
    def runs(all_lines: Column) -> Column:
        starts, ends = F.concat(F.array(F.lit(-1)), places), F.concat(places, F.array(F.size(all_lines)))
        return F.zip_with(starts, ends, lambda before, end: F.slice(all_lines, before + 2, end - before - 1))

    # inside an array of one, so that the text is split once and not for every run
    return F.array_join(F.flatten(F.transform(F.array(lines), runs)[0]), "\n")
