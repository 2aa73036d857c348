"""Quality rules whose cutoffs keep the false rejection of good documents under control.

Each rule rejects a document when a measure of its text exceeds a cutoff. Cutoffs are chosen
per stratum from labelled documents: going from lenient to strict, a cutoff is accepted while
an exact binomial test shows that fewer than `risk` of the good documents exceed it, and the
search stops at the first that fails, so the order needs no correction. Strata with too few
good labelled documents to be tested alone are tested together, as one pooled stratum. The
error level is divided by the number of rules and strata tested (Bonferroni): with probability
1 - `error` no rule rejects more than `risk` of the good documents of any tested stratum. For
the members of the pool this holds of all their documents together, not of each one's.
"""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainfold.llm.batches import add_columns

BLANK = " \t\n\v\f\r"
CAPITALS = bytes(range(65, 91))
#: Measures of a text, worse when higher, and the cutoffs tried for each, lenient to strict.
MEASURES = ("symbol_share", "capital_share", "mark_share", "duplicate_line_share", "repeat_share")
CUTOFFS = [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.075, 0.05, 0.03, 0.02]
COUNTS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, measures array<double>"
)


def repeated_words(words: list) -> int:
    """Words that lie in a three-word window which occurs twice or more."""
    if len(words) < 4:
        return 0
    number = defaultdict(count().__next__)
    codes = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    _, pairs = np.unique(codes[:-1] * len(number) + codes[1:], return_inverse=True)
    _, windows, times = np.unique(pairs[:-1] * len(number) + codes[2:], return_inverse=True, return_counts=True)
    again = np.pad(times[windows] > 1, 2)
    return int((again[2:] | again[1:-1] | again[:-2]).sum())


def measure(text: str | None) -> tuple:
    """The counts, the base rule's verdict and the measures of one text; a null text has none."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    n = len(words)
    chars = len(text) - sum(map(text.count, BLANK))
    symbols = sum(map(text.count, "#*$%&|<>"))
    lines = [line for line in text.split("\n") if line.strip(BLANK)]
    duplicates = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    shares = [
        symbols / max(chars, 1), capitals / max(chars, 1), text.count("!") / max(chars, 1),
        duplicates / max(len(lines), 1), repeats / max(n, 1),
    ]
    return n, chars, symbols, duplicates, repeats, n < 50 or 100 * repeats > 50 * n, shares


def fewer_than(exceeding: int, n: int, risk: float) -> float:
    """The exact binomial p-value of at most `exceeding` of `n`, if each exceeds with chance `risk`."""
    if exceeding >= n:
        return 1.0
    terms = [
        math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(risk) + (n - i) * math.log1p(-risk)
        for i in range(exceeding + 1)
    ]
    top = max(terms)
    return min(1.0, math.exp(top) * sum(math.exp(t - top) for t in terms))


def split_strata(sizes: list[int], risk: float, error: float) -> tuple[int, float]:
    """How many strata are tested alone, and the error level of each test.

    `sizes` are the numbers of good documents, largest first. The rest, at least the smallest
    stratum, forms the pool, which takes in larger strata until it can be tested itself.
    """
    for alone in range(len(sizes) - 1, 0, -1):
        level = error / ((alone + 1) * len(MEASURES))
        if fewer_than(0, min(sizes[alone - 1], sum(sizes[alone:])), risk) <= level:
            return alone, level
    return 0, error / len(MEASURES)


def choose_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str, risk: float, error: float) -> tuple[dict, list]:
    """Cutoffs of the strata tested alone, and those of the pool, which hold for all others.

    There is one for each measure (infinite: never rejects), from good documents. `labels` has
    `doc_id` and `quality` (1: good). Only documents that pass the base rule count, as only
    those meet the cutoffs. The driver gets one row for each stratum.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    held = measured.where(~F.col("base_failed")).join(good, "doc_id", "left_semi")
    exceeding = [F.count_if(F.col("measures")[i] > c) for i in range(len(MEASURES)) for c in CUTOFFS]
    rows = held.groupBy(F.col(stratum).alias("stratum")).agg(F.count(F.lit(1)), *exceeding).collect()
    rows.sort(key=lambda r: (-r[1], r.stratum is None, str(r.stratum)))
    alone, level = split_strata([r[1] for r in rows], risk, error)

    def strictest(n: int, *exceeding: int) -> list[float]:
        chosen = []
        for i in range(len(MEASURES)):
            best = math.inf
            for cutoff, k in zip(CUTOFFS, exceeding[i * len(CUTOFFS) :]):
                if fewer_than(k, n, risk) > level:
                    break
                best = cutoff
            chosen.append(best)
        return chosen

    pool = [sum(counts) for counts in zip(*(r[1:] for r in rows[alone:]))]
    return {r.stratum: strictest(*r[1:]) for r in rows[:alone]}, strictest(*pool) if pool else [math.inf] * len(MEASURES)


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.01, error: float = 0.05) -> DataFrame:
    """`docs` with the counts of `measure`, `base_failed` and `kept`.

    Null and empty texts have no words and fail the base rule. Strata with few or no good
    labelled documents share the pool's cutoffs; null is a stratum of its own. If all strata
    together have too few to show anything, the base rule decides alone. Repeated rows are
    judged alike; columns of the added names are replaced.
    """
    names = [n for n in ("doc_id", stratum) if n in docs.columns]
    measured = add_columns(docs.select(*dict.fromkeys(names), "text"), ["text"], measure, COUNTS)
    cutoffs, pooled = choose_cutoffs(measured.drop("text"), labels, stratum, risk, error)

    def verdict(text: str | None, stratum: str | None) -> tuple:
        *counts, failed, shares = measure(text)
        kept = not failed and all(s <= c for s, c in zip(shares, cutoffs.get(stratum, pooled)))
        return *counts, failed, kept

    kinds = COUNTS.replace("measures array<double>", "kept boolean")
    return add_columns(docs, ["text", stratum], verdict, kinds)
