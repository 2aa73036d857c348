"""ABI decoding of logs into named parameter text, driven by the catalogue.

Each log is joined to its event layout (a broadcast of the catalogue), which
says where every parameter sits: topic words for indexed parameters, head words
of `data` for the rest, seven words for the policy tuple, and an offset, length
and padded bytes for the one string. All slicing, hex and UTF-8 handling runs as
built-in expressions; only the 256-bit word-to-decimal step is an Arrow batch
helper.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainfold.functions.words import words_to_decimal

HEX_DATA = r"^0x([0-9a-f]{64})*$"


def _word_hex(data_hex: Column, i: Column) -> Column:
    return F.substring(data_hex, i * 64 + 1, 64)


def with_words(df: DataFrame) -> DataFrame:
    """Add `_words`: topic words after topic 0, then the data words the layout reads."""
    topic_words = F.transform(
        F.slice("topics", 2, F.greatest(F.size("topics") - 1, F.lit(0))), lambda t: F.substring(t, 3, 64)
    )
    data_hex = F.expr("substring(data, 3)")
    data_words = F.when(
        F.col("data_words") > 0,
        F.transform(F.sequence(F.lit(0), F.col("data_words") - 1), lambda i: _word_hex(data_hex, i)),
    ).otherwise(F.array().cast("array<string>"))
    return df.withColumn("_words", F.concat(topic_words, data_words))


def _string_length(df_words: Column, len_slot: Column) -> Column:
    word = F.element_at(df_words, len_slot + 1)
    high_zero = F.substring(word, 1, 48) == F.lit("0" * 48)
    return F.when(high_zero, F.conv(F.substring(word, 49, 16), 16, 10).try_cast("decimal(20,0)"))


def malformed(df: DataFrame) -> Column:
    """True when a log does not match its event's layout exactly.

    Needs the layout columns. The topic count must be 1 plus the indexed
    parameters; `data` must be exactly one word per static value (seven for the
    tuple), and for a string an offset to the end of the head, a length word and
    the bytes padded to 32.
    """
    words = F.col("_words")
    length = F.length("data")
    head_len = F.lit(2) + F.col("head_words") * 64
    static_ok = length == head_len
    offset_word = F.element_at(words, F.col("string_slot") + 1)
    expected_offset = F.lpad(F.lower(F.hex(F.col("head_words") * 32)), 64, "0")
    str_len = _string_length(words, F.col("n_indexed") + F.col("head_words"))
    padded = F.ceil(str_len / 32).cast("decimal(38,0)")
    string_ok = (
        (length >= head_len + 64)
        & (offset_word == expected_offset)
        & str_len.isNotNull()
        & (length.cast("decimal(38,0)") == head_len + 64 + padded * 64)
    )
    shape_ok = F.when(F.col("string_slot") >= 0, string_ok).otherwise(static_ok)
    ok = (F.size("topics") == F.col("n_indexed") + 1) & F.col("data").rlike(HEX_DATA) & shape_ok
    return ~F.coalesce(ok, F.lit(False))


def _param_text(ty: Column, slot: Column, words: Column, decs: Column, data_hex: Column) -> Column:
    word = F.element_at(words, slot + 1)
    dec = F.element_at(decs, slot + 1)
    tuple_text = F.concat(
        F.lit("["),
        F.array_join(F.transform(F.slice(decs, slot + 1, 7), lambda x: F.concat(F.lit('"'), x, F.lit('"'))), ","),
        F.lit("]"),
    )
    str_len = F.element_at(decs, F.col("n_indexed") + F.col("head_words") + 1).try_cast("bigint")
    str_start = (F.col("head_words") + 1) * 64 + 1
    string_text = F.unhex(F.substring(data_hex, str_start, str_len * 2)).cast("string")  # bytes unchanged
    return (
        F.when(ty == "address", F.concat(F.lit("0x"), F.substring(word, 25, 40)))
        .when(ty == "bytes32", F.concat(F.lit("0x"), word))
        .when(ty == "bool", F.when(dec == "0", F.lit("false")).otherwise(F.lit("true")))
        .when(ty.startswith("uint"), dec)
        .when(ty.startswith("("), tuple_text)
        .when(ty == "string", string_text)
    )


def decode_params(df: DataFrame) -> DataFrame:
    """Add `params`, a map of parameter name to text, for well-formed rows with a layout."""
    df = df if "_words" in df.columns else with_words(df)
    df = df.withColumn("_decs", words_to_decimal(F.col("_words")))
    data_hex = F.expr("substring(data, 3)")
    values = F.transform(
        F.col("param_types"),
        lambda ty, j: _param_text(ty, F.element_at("param_slots", j + 1), F.col("_words"), F.col("_decs"), data_hex),
    )
    return df.withColumn("params", F.map_from_arrays("param_names", values)).drop("_decs")
