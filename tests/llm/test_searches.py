"""Benchmark passages, base patterns and token ids against plain versions on made-up strings."""

from __future__ import annotations

import os
import random
import re

import pytest

from chainfold.llm.decontamination import WINDOW, Index
from chainfold.llm.personal_data import base_spans, luhn
from chainfold.llm.tokens import as_bytes, encoder


def test_passages_equal_a_search_for_every_window():
    rnd = random.Random(4)
    for _ in range(600):
        pool = [b"a", b"b", b"c"][: rnd.choice([1, 2, 3])] + [b"w%d" % i for i in range(rnd.choice([0, 3, 30]))]
        items = [(i, [rnd.choice(pool) for _ in range(rnd.choice([0, 3, 9, 10, 11, 25, 40]))]) for i in range(rnd.randint(0, 5))]
        text = [rnd.choice(pool) for _ in range(rnd.choice([0, 5, 10, 30, 80]))]
        for _, item in items:
            if item and rnd.random() < 0.6:
                at, start = rnd.randint(0, len(text)), rnd.randint(0, len(item) - 1)
                text[at:at] = item[start : start + rnd.randint(1, 30)]
        hit, named = set(), set()
        for item_id, item in items:
            n = min(len(item), WINDOW)
            windows = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)} if n else ()
            for k in range(len(text) - n + 1):
                if tuple(text[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    named.add(item_id)
        spans, found = Index(items).search(text)
        assert ({i for a, b in spans for i in range(a, b)}, found) == (hit, named)


def plain_spans(text: str) -> list[tuple]:
    """The four base patterns as they are written down, matched by `re`."""
    def digits(m) -> str:
        return re.sub("[^0-9]", "", m[0])

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = [(kind, *m.span()) for kind, (pattern, holds) in patterns.items() for m in re.finditer(pattern, text) if holds(m)]
    return sorted(found, key=lambda s: (s[1], list(patterns).index(s[0])))


def test_base_patterns_equal_the_plain_ones():
    rnd = random.Random(6)
    parts = ["1", "23", "192.168.0.1", "4111 1111 1111 1111", "+49 (30) 123-4567", "@", ".", "a", "x.y", "-", " ", "+", "%", "255", "0000", "é", "b@c.de", "(", ")"]
    for _ in range(30_000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(1, 14)))
        assert base_spans(text) == plain_spans(text), text


def test_very_long_numbers_do_not_stop_the_search():
    text = f"0.0.{'0' * 6000}.1 and {'0' * 6000}7.1.1.1"
    assert [s[0] for s in base_spans(text) if s[0] == "ip"] == ["ip", "ip"] and base_spans(text) == plain_spans(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_tokenizer_s_on_random_strings(name):
    ids = encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rnd = random.Random(7)
    letters = list("abcdeXYZéÉßøŒœĳŉſıŸŽ   \n.,!?'\"()-_0192")
    odd = [*letters, *"½ªº×÷ΣσςİǅK漢🙂\t\r\x1c\x85́", "'s", "'LL", "n't", "...", "\r\n", "<|endoftext|>"]
    for pool in (letters, odd):
        for _ in range(8000):
            text = "".join(rnd.choice(pool) for _ in range(rnd.choice([1, 3, 8, 30, 100])))
            assert ids.encode(text) == as_bytes(ids.vocabulary.whole(text)), repr(text)
