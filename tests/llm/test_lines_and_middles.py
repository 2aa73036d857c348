"""Line deduplication and fill-in-the-middle against plain Python, on made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chainfold.llm.fill_in_middle import fill_in_middle, restored
from chainfold.llm.lines import BLANKS, without_repeated_lines

SCHEMA = "doc_id long, text string"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def cleaned(docs: list[tuple]) -> dict:
    """Lines before, lines dropped and the rest of every document."""
    def key(line: str) -> str:
        return line.strip(BLANKS).translate(LOWER)

    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == doc_id]
        out[doc_id] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return out


def test_lines_equal_a_plain_version(spark):
    rnd = random.Random(3)
    pool = ["A shared line of text", "a SHARED line of text \r", "ÉTÉ chaud et long", "été chaud et long", "short", "", "  ", "abcdefghij", "ABCDEFGHI"]
    docs = [(i, "\n".join(rnd.choice([*pool, f"one of many {rnd.randint(0, 80)}"]) for _ in range(rnd.randint(0, 14)))) for i in range(300)]
    docs += [(900, None), (901, ""), (902, "\n\n"), (903, "A shared line of text\n" * 30_000 + "last")]
    found = without_repeated_lines(spark.createDataFrame(docs, SCHEMA)).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in found} == cleaned(docs)


def test_lines_of_repeated_rows_and_rows_without_id(spark):
    line = "this line is in three rows"
    docs = spark.createDataFrame([(1, line), (1, line), (None, line)], SCHEMA).withColumn("keeper", F.lit("x"))
    assert all(r.n_dropped == 0 and r.keeper == "x" for r in without_repeated_lines(docs).collect())
    more = docs.unionByName(docs.limit(1).select(F.lit(2).alias("doc_id"), "text", "keeper"))
    found = sorted((r.doc_id or 0, r.n_dropped) for r in without_repeated_lines(more).collect())
    assert found == [(0, 1), (1, 0), (1, 0), (2, 1)]


def rearranged(doc_id: int, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    one, two = sorted(x % (len(text) + 1) for x in h[:2])
    before, middle, after = text[:one], text[one:two], text[two:]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", len(before), len(middle), f"<S>{after}<P>{before}<M>{middle}"
    return len(text), "psm", len(before), len(middle), f"<P>{before}<S>{after}<M>{middle}"


def test_middles_equal_a_plain_version_and_can_be_restored(spark):
    rnd = random.Random(4)
    sizes = [0, 1, 2, 7, 8, 9, 40, 700]
    docs = [(i, "".join(rnd.choice("ab é漢🙂<P>SM\n") for _ in range(rnd.choice(sizes)))) for i in range(3000)]
    docs += [(5000, None), (5001, "漢" * 400_000)]
    table = spark.createDataFrame(docs, SCHEMA).withColumns({"cut": F.lit(1), "h": F.lit(2), "Form": F.lit(3)})
    found = fill_in_middle(table).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    texts = {i: t or "" for i, t in docs}
    assert len(found) == len(docs)
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == rearranged(r.doc_id, texts[r.doc_id])
        assert r.back == texts[r.doc_id] and (r.cut, r.h) == (1, 2)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("operator", [without_repeated_lines, fill_in_middle])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
