"""Packing documents into fixed-length token sequences, first-fit decreasing.

Documents are cut into pieces of at most one sequence. Pieces go to randomised groups: they
are dealt out and sorted by a hash, and every `GROUP_PIECES` pieces in a row are packed on
their own, longest first, each into the first sequence with room for it. A tournament tree
over the sequences' free room finds that sequence in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainfold.llm.batches import map_rows
from chainfold.llm.token_files import squeeze, unsqueeze
from chainfold.llm.tokens import as_bytes, encoder

#: Pieces packed together; a group's ids take at most this many sequences of memory.
GROUP_PIECES = 8192


def first_fit_decreasing(sizes: list[int], capacity: int) -> list[tuple[int, int, int]]:
    """(item, bin, offset in the bin) for each size, longest first, ties in given order."""
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # node i holds the most room among the bins below it
    placed = []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, node = sizes[item], 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        placed.append((item, node - leaves, capacity - room[node]))
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return placed


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Every document's ids, followed by `end_id`, as pieces of sequences of `length` ids.

    Returns a row for each piece: `doc_id`, `start` (the document's ids before it),
    `length`, `ids` (little-endian unsigned 32-bit), `doc_tokens`, `sequence_id` and
    `offset` in the sequence. Null and empty texts are the end id alone; repeated rows and
    null ids are packed like any other; columns besides `doc_id` and `text` are ignored.
    """
    end = as_bytes([end_id])

    def pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            ids = encoder(tokenizer).encode(text) + end
            for at in range(0, len(ids), 4 * length):
                piece = ids[at : at + 4 * length]
                yield doc_id, at // 4, len(piece) // 4, len(ids) // 4, squeeze(piece)

    def groups(rows: Iterator[tuple]) -> Iterator[tuple]:
        first = TaskContext.get().partitionId() << 36
        while group := list(islice(rows, GROUP_PIECES)):
            used = 0
            for item, sequence, offset in first_fit_decreasing([r[2] for r in group], length):
                doc_id, start, n, doc_tokens, packed = group[item]
                used = max(used, sequence + 1)
                yield doc_id, start, n, unsqueeze(packed).tobytes(), doc_tokens, first + sequence, offset
            first += used

    cut = map_rows(
        docs.select("doc_id", "text"), pieces, "doc_id long, start long, length long, doc_tokens long, packed binary"
    )
    # sorted by the hash and all else that tells pieces apart: a repeated task forms the same groups
    dealt = cut.withColumn("deal", F.xxhash64("doc_id", "start", "packed")).repartition("deal")
    dealt = dealt.sortWithinPartitions("deal", "doc_id", "start").drop("deal")
    return map_rows(
        dealt, groups,
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
