"""Finding benchmark passages in documents by winnowing.

Texts are word sequences. Of the hashes of all 5-word grams in a window of ten words the
smallest is the window's fingerprint, so two texts that share ten words in a row share a
fingerprint at the same place of them. Only fingerprints and their places are indexed. Where
one of a document's is among the benchmark's, the two texts are compared word by word from
there in both directions, and ten equal words or more are a hit.

The benchmark is taken in blocks of at most `BLOCK_WORDS` words (or one item), each sent to
all workers as one index of a few bytes a word; a larger benchmark takes more passes, not
more memory.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainfold.llm.batches import add_columns
from chainfold.sources.store import new_run_dir

WINDOW, GRAM = 10, 5
BLOCK_WORDS = 2_000_000
#: ASCII letters in lower case and digits are word characters, as are all bytes above ASCII.
SPACED = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)
RESULT = "n_words long, hit_spans array<struct<first:int,last:int>>, items array<bigint>"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(SPACED).split()


def fingerprints(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ten words, the smallest hash of the 5-word grams in it and its first place."""
    n = len(hashes) - GRAM + 1
    grams = np.zeros(n, np.uint64)
    for i in range(GRAM):
        grams = (grams ^ hashes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(32)
    each = n - (WINDOW - GRAM)
    least, place = grams[:each].copy(), np.arange(each)
    for i in range(1, WINDOW - GRAM + 1):
        less = grams[i : i + each] < least
        least[less] = grams[i : i + each][less]
        place[less] = np.flatnonzero(less) + i
    return least, place


class Index:
    """A block of benchmark items: their words in a row, and where which fingerprint stands."""

    def __init__(self, items: list[tuple[int, list[bytes]]]):
        self.codes: dict[bytes, int] = {}
        self.short: dict[int, dict[bytes, list[int]]] = defaultdict(lambda: defaultdict(list))  # items below ten words, whole
        coded = [(item_id, np.array([self.codes.setdefault(w, len(self.codes) + 1) for w in item], np.int32)) for item_id, item in items]
        self.hashes = np.array([0, *(xxhash.xxh64_intdigest(w) for w in self.codes)], np.uint64)
        apart = np.array([-1], np.int32)  # equals no word, so no hit runs on into the next item
        text, prints, places, self.starts, self.ids, size = [apart], [], [], [], [], 1
        for item_id, codes in coded:
            if len(codes) < WINDOW:
                if len(codes):
                    self.short[len(codes)][codes.tobytes()].append(item_id)
                continue
            least, place = fingerprints(self.hashes[codes])
            prints.append(least)
            places.append(place + size)
            self.starts.append(size)
            self.ids.append(item_id)
            text += [codes, apart]
            size += len(codes) + 1
        self.short = {n: dict(found) for n, found in self.short.items()}
        self.text = np.concatenate(text)
        both = np.unique(np.rec.fromarrays([np.concatenate([np.empty(0, np.uint64), *prints]), np.concatenate([np.empty(0, np.int64), *places])]))
        self.prints, self.places = both.f0.copy(), both.f1.copy()

    def search(self, text_words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Spans (first word, end) that benchmark windows cover in a text, and the items they are from."""
        known = self.codes.get
        codes = np.array([known(w, 0) for w in text_words], np.int32)
        unknown = np.concatenate([[0], np.cumsum(codes == 0)])
        spans, items = [], set()
        for size, whole in self.short.items():
            for i in np.flatnonzero(unknown[size:] == unknown[:-size]).tolist() if len(codes) >= size else ():
                if found := whole.get(codes[i : i + size].tobytes()):
                    spans.append((i, i + size))
                    items.update(found)
        if len(codes) >= WINDOW and len(self.prints):
            at = np.flatnonzero(unknown[WINDOW:] == unknown[:-WINDOW])  # windows of benchmark words only
            if len(at):
                least, place = (values[at] for values in fingerprints(self.hashes[codes]))
                first, end = np.searchsorted(self.prints, least, "left"), np.searchsorted(self.prints, least, "right")
                hits = np.unique(np.stack([place, first, end])[:, first < end], axis=1)
                self._extend(codes, hits.T.tolist(), spans, items)
        return merged(spans), items

    def _extend(self, codes: np.ndarray, hits: list[list[int]], spans: list[tuple[int, int]], items: set[int]) -> None:
        """Compare text and benchmark from each shared fingerprint on, as far as their words are equal."""
        done: dict[int, int] = {}  # how far each alignment of the two has been compared
        for place, first, end in hits:
            for there in self.places[first:end].tolist():
                shift = there - place
                if done.get(shift, -1) > place:
                    continue
                left, right = place, place
                while left and codes[left - 1] == self.text[left - 1 + shift]:
                    left -= 1
                while right < len(codes) and codes[right] == self.text[right + shift]:
                    right += 1
                done[shift] = max(right, place + 1)
                if right - left >= WINDOW:
                    spans.append((left, right))
                    items.add(self.ids[bisect_right(self.starts, there) - 1])


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions as disjoint spans in order."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """Items with words, in blocks; the driver holds one block at a time."""
    held, size = [], 0
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        if item := words(text):
            if held and size + len(item) > BLOCK_WORDS:
                yield held
                held, size = [], 0
            held.append((item_id, item))
            size += len(item)
    yield held


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` with `n_words`, `hit_spans` (word positions, end exclusive) and `items`.

    A span is covered by windows of ten words in a row of a benchmark item; an item of fewer
    words is one window. Null and empty texts have no words, and such items no windows.
    Items with equal windows are all named; repeated rows are searched alike; an empty
    benchmark finds nothing. Columns of the added names are replaced.
    """
    spark = docs.sparkSession
    work = new_run_dir(spark, "decontamination")
    for number, block in enumerate(blocks(benchmark)):
        if number:  # one block's index at a time is in memory
            docs.write.parquet(f"{work}/{number}")
            docs = spark.read.parquet(f"{work}/{number}")
        before = ["hit_spans", "items"] if number else []
        docs = add_columns(docs, ["text", *before], searcher(spark.sparkContext.broadcast(Index(block))), RESULT)
    return docs


def searcher(index: Broadcast) -> Callable:
    """Adds what one block finds in a text to what earlier ones have found."""

    def search(text: str | None, spans: list | None = None, items: list | None = None) -> tuple:
        found = words(text)
        new_spans, new_items = index.value.search(found)
        spans = merged([*new_spans, *((s["first"], s["last"]) for s in spans or [])])
        return len(found), spans, list(new_items.union(items or []))

    return search


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` in which no benchmark window occurs, with their own columns."""
    found = find_contamination(docs.select(F.struct("*").alias("doc"), "text"), benchmark)
    return found.where(F.size("items") == 0).select("doc.*")
