"""Token counts by byte-pair merging, without producing any ids.

The symbols of a unit form a linked list and its adjacent pairs a heap by merge rank. The
lowest pair is merged again and again; the count is the number of initial symbols minus the
number of merges. Each distinct word is merged once per worker.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame

from chainfold.llm.batches import add_columns
from chainfold.llm.tokens import Gap, Vocabulary, WordValues


def count_after_merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left after merging the lowest-ranked adjacent pair, leftmost first, while any has a rank."""
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[p], i, p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks]
    heapify(heap)
    merges = 0
    while heap:
        _, i, (left, right) = heappop(heap)
        j = after[i]
        if j >= n or symbols[i] != left or symbols[j] != right:
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = left + right, ""
        merges += 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (pair := (symbols[i], symbols[k])) in ranks:
                heappush(heap, (ranks[pair], i, pair))
        if (h := before[i]) >= 0 and (pair := (symbols[h], symbols[i])) in ranks:
            heappush(heap, (ranks[pair], h, pair))
    return n - merges


class Counter:
    """Counts the tokens of whole texts for one tokenizer file."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        model = self.vocabulary.spec["model"]
        ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(model["merges"])}
        suffix = model["end_of_word_suffix"] or ""

        def count(unit: str) -> int:
            return count_after_merges([*unit[:-1], unit[-1] + suffix], ranks)

        self.words = WordValues(self.vocabulary, count, 0)

    def count(self, text: str | None) -> int:
        """Tokens of a text; special tokens written in it count as one each."""
        if not text:
            return 0
        for mark in self.vocabulary.special:
            if mark in text:
                return text.count(mark) + sum(map(self.count, text.split(mark)))
        first, *rest = text.split(" ")
        try:
            n = self.words.first(first) + sum(map(self.words.__getitem__, rest))
        except Gap:
            return self.words.first(text)
        self.words.trim()
        return n


@lru_cache(maxsize=2)
def counter(path: str) -> Counter:
    """The worker's counter for a tokenizer file, shared by the tasks it runs."""
    return Counter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """`docs` with `n_bytes` (UTF-8), `n_tokens` and `over_limit` (more than `limit` tokens).

    Null and empty texts have none. Rows are counted one by one, so repeated rows and null
    ids need nothing special; columns of these three names are replaced.
    """

    def counts(text: str | None) -> tuple:
        n = counter(tokenizer).count(text)
        return len((text or "").encode()), n, n > limit

    return add_columns(docs, ["text"], counts, "n_bytes long, n_tokens long, over_limit boolean")
