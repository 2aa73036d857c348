"""Toxicity by compression distance between two zstandard dictionaries.

One dictionary is built from the language of toxic documents, one from ordinary language.
A text is read in windows of one word; a window that compresses better with the toxic
dictionary leans that way by the bytes saved. A logistic curve, fitted on labelled documents
that the dictionaries have not seen, turns the numbers of leaning windows into a score.

Labels mark whole documents, most of whose words are ordinary, so toxic text is first
narrowed down: words enter the toxic dictionary if they contain a character run that occurs
in clearly more toxic than ordinary documents.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import numpy as np
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainfold.llm.batches import add_columns

#: Bound of the training sample: labelled documents of either class, and words that each gives a dictionary.
SAMPLE, SAMPLE_WORDS = 1500, 1500
#: Length of character runs; standard errors, and times, by which their shares must differ.
RUN, CONTRAST, TIMES = 6, 5.0, 10
DICTIONARY_WORDS = {"toxic": 1500, "ordinary": 3000}
#: Bytes saved from which a window counts as leaning, each a feature of its own.
SAVED = (2, 3, 4, 5)
CACHED_WORDS = 500_000


def windows(text: str | None) -> set[str]:
    return set((text or "").lower().split())


def runs(word: str) -> set[str]:
    word = f" {word} "
    return {word[i : i + RUN] for i in range(max(1, len(word) - RUN + 1))}


def build_dictionaries(toxic: list[list[str]], ordinary: list[list[str]]) -> tuple[bytes, bytes]:
    """Raw dictionaries, most common words last, where references to them are shortest."""
    seen = [Counter(r for doc in docs for r in set().union(*map(runs, doc))) for docs in (toxic, ordinary)]
    n, m = max(1, len(toxic)), max(1, len(ordinary))

    def is_marked(run: str, a: int) -> bool:
        b = seen[1][run]
        p = (a + b) / (n + m)
        error = np.sqrt(p * (1 - p) * (1 / n + 1 / m) + 1e-12)
        return a / n > TIMES * (b + 0.5) / m and a / n - b / m > CONTRAST * error

    marked = {r for r, a in seen[0].items() if a > 2 and is_marked(r, a)}
    of_toxic = Counter(w for doc in toxic for w in doc if not marked.isdisjoint(runs(w)))
    of_ordinary = Counter(w for doc in ordinary for w in doc if marked.isdisjoint(runs(w)))

    def content(words: Counter, size: int) -> bytes:
        common = sorted(words, key=lambda w: (-words[w], w))[:size]
        return f" {' '.join(reversed(common))} ".encode() if common else b""

    return content(of_toxic, DICTIONARY_WORDS["toxic"]), content(of_ordinary, DICTIONARY_WORDS["ordinary"])


class Distance(dict):
    """Bytes that the toxic dictionary saves on a word over the ordinary one, kept up to a bound."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        super().__init__()
        self.toxic, self.ordinary = self.compressor(toxic), self.compressor(ordinary)

    @staticmethod
    def compressor(content: bytes) -> zstandard.ZstdCompressor:
        raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(content) > 8 else None
        return zstandard.ZstdCompressor(3, dict_data=raw, write_content_size=False, write_dict_id=False)

    def __missing__(self, word: str) -> int:
        window = f" {word} ".encode()
        self[word] = saved = len(self.ordinary.compress(window)) - len(self.toxic.compress(window))
        return saved

    def features(self, words) -> list[float]:
        saved = Counter(map(self.__getitem__, words))
        if len(self) > CACHED_WORDS:
            self.clear()
        leaning = [sum(n for s, n in saved.items() if s >= least) for least in SAVED]
        return [1.0, *np.log1p(leaning).tolist(), *(k / max(1, len(words)) for k in leaning)]


@lru_cache(maxsize=1)
def distance(toxic: bytes, ordinary: bytes) -> Distance:
    return Distance(toxic, ordinary)


def logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Coefficients of a weighted logistic regression with a small ridge, by Newton's method."""
    beta = np.zeros(features.shape[1])
    ridge = np.eye(len(beta)) * 1e-2 * max(1.0, weights.sum() / 100)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        slope = features.T @ (weights * (labels - p)) - ridge @ beta
        curve = (features * (weights * p * (1 - p) + 1e-9)[:, None]).T @ features + ridge
        beta += np.linalg.solve(curve, slope)
    return beta


def train(docs: DataFrame, labels: DataFrame) -> tuple[bytes, bytes, list[float]]:
    """Both dictionaries and the score's coefficients, from `labels` (doc_id, toxic).

    Per class, about `SAMPLE` documents chosen by hash make the dictionaries, with `SAMPLE_WORDS`
    words of each, also by hash. As many others make the score, weighted to the classes' shares
    among all labels; they are measured as whole texts, like those to be scored. A document
    with differing labels counts as toxic.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    shares = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("toxic") == k).orderBy(order, "doc_id").limit(2 * SAMPLE) for k in (0, 1)]
    place = F.row_number().over(Window.orderBy(order, "doc_id"))  # of at most four times SAMPLE rows
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]).withColumn("half", place % 2))
    known_docs = docs.select("doc_id", "text").join(chosen, "doc_id")
    words = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"))
    some = F.slice(F.transform(F.array_sort(F.transform(words, lambda w: F.struct(F.xxhash64(w), w.alias("w")))), lambda s: s["w"]), 1, SAMPLE_WORDS)
    first = known_docs.where("half = 1").select("toxic", some.alias("words")).collect()
    dictionaries = build_dictionaries(*([[w for w in r.words if w] for r in first if r.toxic == k] for k in (1, 0)))
    measured = add_columns(
        known_docs.where("half = 0").select("toxic", "text"), ["text"],
        lambda text: (distance(*dictionaries).features(windows(text)),), "features array<double>",
    )
    second = sorted(map(tuple, measured.select("toxic", "features").collect()))
    if not second:
        return *dictionaries, [0.0] * (1 + 2 * len(SAVED))
    toxic, features = (np.array(c) for c in zip(*second))
    weights = np.array([shares[k] / max(1, (toxic == k).sum()) for k in toxic])
    return *dictionaries, logistic(features, toxic, weights * len(toxic) / weights.sum()).tolist()


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """`docs` with `score` (0 to 1, higher: more likely toxic) and `predicted` (1 from `threshold`).

    Only texts are scored; null and empty ones get the score of a text without leaning
    windows. Repeated rows are scored alike, and without labels every score is a half.
    Columns of the added names are replaced.
    """
    toxic, ordinary, beta = train(docs, labels)

    def score(text: str | None) -> tuple:
        found = distance(toxic, ordinary).features(windows(text))
        p = float(1 / (1 + np.exp(-np.dot(found, beta))))
        return p, int(p >= threshold)

    return add_columns(docs, ["text"], score, "score double, predicted int")
