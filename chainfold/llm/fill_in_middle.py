"""Documents rearranged for training models to fill in a missing middle.

A document is cut into prefix, middle and suffix at two random places between code points
and written with marks in front of the parts, so that the middle comes last. The cuts are
found in the UTF-8 bytes, eight at a time: each word of 64 bits gets a mark on every byte
that ends a code point, the marks are counted, and a place is looked up first in the running
counts of the words and then inside its word. No text is turned into Python strings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: One bit, and the highest bit, of every byte of a word.
ONES, HIGH = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"


class CodePoints:
    """Where the code points of some UTF-8 bytes end."""

    def __init__(self, data: np.ndarray):
        words = np.zeros(len(data) // 8 + 2, "<u8")
        words.view(np.uint8)[: len(data)] = data
        # every byte but 10xxxxxx begins a code point, and so the byte before it ends one
        begins = (words >> np.uint64(7) & ~(words >> np.uint64(6)) & ONES) ^ ONES
        self.ends = begins[:-1] >> np.uint64(8) | begins[1:] << np.uint64(56)
        self.through = np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)

    def before(self, at: np.ndarray) -> np.ndarray:
        """How many code points end in the first `at` bytes."""
        word, byte = at >> 3, (at & 7).astype(np.uint64)
        inside = self.ends[word] & ((np.uint64(1) << byte * np.uint64(8)) - np.uint64(1))
        return np.where(word > 0, self.through[word - 1], 0) + np.bitwise_count(inside)

    def end(self, count: np.ndarray) -> np.ndarray:
        """The length in bytes of the first `count` code points."""
        word = np.searchsorted(self.through, count)
        rest = (count - np.where(word > 0, self.through[word - 1], 0)).astype(np.uint64)
        running = self.ends[word] * ONES  # byte i: code points that end in bytes 0 to i
        earlier = 8 - np.bitwise_count((running | HIGH) - rest * ONES & HIGH).astype(np.int64)
        return np.where(count > 0, word * 8 + earlier + 1, 0)


@F.arrow_udf(T.StructType().add("n", "long").add("first", "long").add("second", "long"))
def cut_places(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Code points of each text, and the bytes before its two cuts."""
    text = text.cast(pa.large_binary())
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, np.int64)[text.offset : text.offset + len(text) + 1]
    points = CodePoints(np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]])
    starts = offsets - offsets[0]
    reached = points.before(starts)
    n = np.diff(reached)
    cuts = [points.end(reached[:-1] + np.asarray(h) % (n + 1)) - starts[:-1] for h in (one, other)]
    return pa.StructArray.from_arrays([pa.array(v) for v in (n, np.minimum(*cuts), np.maximum(*cuts))], ["n", "first", "second"])


def fill_in_middle(docs: DataFrame, epoch: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """`docs` with `n` (code points), `form`, `prefix_chars`, `middle_chars` and the rearranged `output`.

    The hash of `epoch` and `doc_id` chooses the two cuts and the form, so that a repeated run
    gives the same rows and another epoch other ones. `psm` is prefix, suffix, middle and `spm`
    suffix, prefix, middle, the latter for about `suffix_first_percent` of the rearranged rows.
    `plain` rows keep their text: about `plain_percent` of all, empty texts and texts that hold
    a mark; their two lengths are null. A null text counts as empty and a null id as an empty
    one; repeated rows get the same result, and columns of the five names are replaced.
    """
    kept = [F.col(f"_doc.`{c}`") for c in docs.columns if c.lower() not in ("n", "form", "prefix_chars", "middle_chars", "output")]
    digest = F.sha2(F.concat(F.lit(f"{epoch}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = docs.select(F.struct(*docs.columns).alias("_doc"), F.coalesce("text", F.lit("")).alias("text"), digest.alias("h"))
    h = [F.conv(F.substring("h", 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    rows = rows.select("_doc", "text", cut_places("text", h[0], h[1]).alias("cut"), h[2].alias("h3"), h[3].alias("h4"))
    marked = F.greatest(*(F.contains("text", F.lit(m)) for m in MARKS))
    form = F.when((F.col("text") == "") | marked | (F.col("h3") % 100 >= 100 - plain_percent), "plain")
    form = form.when(F.col("h4") % 100 < suffix_first_percent, "spm").otherwise("psm")

    def part(start: Column, end: Column) -> Column:
        return F.substring(F.col("text").cast("binary"), start.cast("int") + 1, (end - start).cast("int")).cast("string")

    first, second = F.col("cut.first"), F.col("cut.second")
    rows = rows.withColumns({
        "form": form, "prefix": part(F.lit(0), first), "middle": part(first, second), "suffix": part(second, F.octet_length("text")),
    })
    output = (
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), "prefix", F.lit(SUFFIX), "suffix", F.lit(MIDDLE), "middle"))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), "suffix", F.lit(PREFIX), "prefix", F.lit(MIDDLE), "middle"))
        .otherwise(F.col("text"))
    )
    chars = [F.when(F.col("form") != "plain", F.char_length(c)).cast("long").alias(f"{c}_chars") for c in ("prefix", "middle")]
    return rows.select(*kept, F.col("cut.n").alias("n"), "form", *chars, output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that `fill_in_middle` wrote as `output` in `form`."""
    def after(text: Column, mark: str) -> Column:
        return F.substring_index(text, mark, -1)

    def between(text: Column, mark: str) -> Column:
        """What stands behind the first mark and before `mark`."""
        return F.substring(F.substring_index(text, mark, 1), len(mark) + 1, 2**31 - 1)

    parts, middle = F.substring_index(output, MIDDLE, 1), after(output, MIDDLE)
    return (
        F.when(form == "psm", F.concat(between(parts, SUFFIX), middle, after(parts, SUFFIX)))
        .when(form == "spm", F.concat(after(parts, PREFIX), middle, between(parts, PREFIX)))
        .otherwise(output)
    )
