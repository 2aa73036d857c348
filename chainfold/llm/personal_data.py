"""Finding personal data: base patterns, and a semi-Markov random field that adds spans.

Emails, IP addresses, payment cards and phone numbers are found by pattern. The model then
reads the stretches around digits, @ signs and long runs of letters. It scores whole
candidate spans (shape, digits, check digit, neighbours) for every kind, and a dynamic
program over spans of bounded length chooses boundaries and kinds together. It is trained on
a bounded sample of such stretches, labelled by the patterns and by secrets that text assigns
in quotes, and finds what looks the same without matching any of these. A run of letters is
told from a long word by whether a secret's name stands before it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainfold.llm.batches import add_columns, map_rows

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]+\Z")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Labels for training only: a quoted value that a secret's name is given.
ASSIGNED = re.compile(r"(?:token|secret|password|api_?key) ?[=:] ?[\"']([0-9A-Za-z_-]{16,})[\"']", re.IGNORECASE)
SIGN = re.compile(r"[0-9@]")
#: A secret's name and what stands between it and the value.
NAMED = re.compile(r"(?:token|secret|password|api_?key) ?[=:] ?[\"']?", re.IGNORECASE)
#: Whole runs of letters, hyphens and underscores that may be a secret without digits.
LETTERS = re.compile(r"(?<![\w-])(?=[_-]*[A-Za-z])[A-Za-z_-]{16,}+(?![\w-])")
#: What the model reads around.
OPENING = re.compile(rf"{SIGN.pattern}|{LETTERS.pattern}")
#: Training replaces digits by these letters to show secrets without digits.
AS_LETTERS = str.maketrans("0123456789", "ghjkmnpqrs")
UNIT = re.compile(r"[^\W_]+|[^\s]", re.ASCII)
#: Longest span in units, and characters of context on either side of an opening.
MAX_UNITS, CONTEXT = 16, 24
#: Bound of the training sample, in stretches of each kind (and with none: with digits or without). Long ones are taken in parts.
SAMPLE, PART_CHARS = 100, 400

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches from each @ sign outwards, so long words without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        first = at
        while first > free and (text[first - 1] in "._%+-" or text[first - 1].isascii() and text[first - 1].isalnum()):
            first -= 1
        if first < at and (m := DOMAIN.match(text, at)):
            yield first, m.end()
            free = m.end()
        at = text.find("@", max(at + 1, free))


def base_spans(text: str) -> list[Span]:
    """Spans of the four base kinds by start, then kind in the order of `BASE_KINDS`."""
    if not SIGN.search(text):
        return []
    found = [("email", a, b) for a, b in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(n := p.lstrip("0")) < 4 and int(n or 0) < 256 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 12 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Disjoint parts of a text around what may open a span, cut between words."""
    first = last = -1
    for m in OPENING.finditer(text):
        if last < 0 or m.start() - CONTEXT > last:
            if last >= 0:
                yield first, last
            first = max(last, text.rfind(" ", 0, max(0, m.start() - CONTEXT)) + 1)
        if m.end() > last - CONTEXT:
            end = text.find(" ", m.end() + CONTEXT)
            last = end if end >= 0 else len(text)
    if last >= 0:
        yield first, last


def candidates(part: str) -> tuple[list[tuple[int, int]], Iterator[tuple[int, int, list[str]]]]:
    """Unit spans of a stretch, and (first unit, end unit, features) of every possible span, one at a time."""
    units = [m.span() for m in UNIT.finditer(part)]
    return units, _spans(part, units)


def _spans(part: str, units: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[str]]]:
    texts = [part[a:b] for a, b in units]

    def features(i: int, j: int, whole: str, digits: str) -> list[str]:
        longest = max(texts[i:j], key=len)
        shape = re.sub(r"[A-Za-z]+", "a", re.sub(r"[0-9]+", "9", whole)) if len(longest) < 16 or longest.isdigit() else "long"
        return [
            "any", f"shape {shape[:24]}", f"digits {min(len(digits), 20)}", f"units {j - i}",
            f"longest {min(len(longest), 32) // 4} {longest.isdigit()} {longest.isalpha()}",
            f"check {len(digits) >= 12 and luhn(digits)} {whole.isdigit()}",
            f"before {texts[i - 1] if i and not texts[i - 1][0].isalnum() else ''}",
            f"after {texts[j] if j < len(texts) and not texts[j][0].isalnum() else ''}",
            f"joined {i > 0 and units[i - 1][1] == units[i][0]} {j < len(units) and units[j][0] == units[j - 1][1]}",
        ]

    for i, start in enumerate(texts):
        if not (start[0].isalnum() or start in "+("):
            continue
        for j in range(i + 1, min(i + MAX_UNITS, len(units)) + 1):
            if units[j - 1][0] - units[max(i, j - 2)][1] > 1:
                break  # spans have no more than one blank in a row
            if not texts[j - 1][-1].isalnum():
                continue
            whole = part[units[i][0] : units[j - 1][1]]
            if digits := digits_of(whole):
                yield i, j, features(i, j, whole, digits)
    if runs := [m.span() for m in LETTERS.finditer(part)]:
        named = {m.end() for m in NAMED.finditer(part)}
        first, end = {a: i for i, (a, _) in enumerate(units)}, {b: j for j, (_, b) in enumerate(units, 1)}
        for a, b in runs:
            i, j = first[a], end[b]
            yield i, j, [f"letters {a in named} {f}" for f in features(i, j, part[a:b], "")]


class SpanModel:
    """Weights of span features for each kind; text outside spans scores zero."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    def find(self, text: str) -> list[Span]:
        """The best set of disjoint spans in a text."""
        found = []
        for first, last in stretches(text) if self.weights else ():
            units, spans = candidates(text[first:last])
            best: list[tuple[float, Span | None, int]] = [(0.0, None, 0)] * (len(units) + 1)
            by_end: dict[int, list] = {}
            for i, j, features in spans:
                score = sum(self.weights[f] for f in features if f in self.weights)
                if np.ndim(score) and (top := float(score.max())) > 0:
                    by_end.setdefault(j, []).append((i, top, KINDS[int(score.argmax())]))
            for j in range(1, len(best)):
                best[j] = (best[j - 1][0], None, j - 1)
                for i, score, kind in by_end.get(j, ()):
                    if best[i][0] + score > best[j][0]:
                        best[j] = (best[i][0] + score, (kind, first + units[i][0], first + units[j - 1][1]), i)
            j = len(units)
            while j:
                _, span, j = best[j]
                if span:
                    found.append(span)
        return sorted(found, key=lambda s: s[1])


def labels_of(part: str) -> dict[tuple[int, int], str]:
    """Kinds of the spans that the patterns label in a training stretch."""
    return {(a, b): k for k, a, b in base_spans(part)} | {m.span(1): "secret" for m in ASSIGNED.finditer(part)}


def without_digits(parts: list[str]) -> Iterator[str]:
    """Stretches with assigned secrets whose digits are letters, as few texts hold such."""
    for part in parts:
        changed = ASSIGNED.sub(lambda m: m[0].translate(AS_LETTERS), part)
        if changed != part:
            yield changed


def train(parts: list[str], rounds: int = 12, rate: float = 0.5, decay: float = 1e-3) -> SpanModel:
    """Maximum likelihood by stochastic gradient, with all segmentations of a stretch in the sum."""
    number: dict[str, int] = {}
    examples = []
    for part in [*parts, *without_digits(parts)]:
        units, spans = candidates(part)
        spans = list(spans)
        labels = labels_of(part)
        gold = [KINDS.index(labels.get((units[i][0], units[j - 1][1]), "")) if (units[i][0], units[j - 1][1]) in labels else -1 for i, j, _ in spans]
        features = np.array([[number.setdefault(f, len(number)) for f in fs] for _, _, fs in spans], np.int64)
        if len(spans):
            examples.append((len(units), [(i, j) for i, j, _ in spans], features, np.array(gold)))
    weights = np.zeros((len(number), len(KINDS)))
    seen = np.full_like(weights, 1e-6)
    for _ in range(rounds):
        for n, spans, features, gold in examples:
            scores = weights[features].sum(axis=1)
            totals = np.logaddexp.reduce(scores, axis=1)
            ahead, behind = np.zeros(n + 1), np.zeros(n + 1)
            ends: list[list[int]] = [[] for _ in range(n + 1)]
            starts: list[list[int]] = [[] for _ in range(n + 1)]
            for s, (i, j) in enumerate(spans):
                ends[j].append(s)
                starts[i].append(s)
            for j in range(1, n + 1):
                ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[spans[s][0]] + totals[s] for s in ends[j])])
            for i in range(n - 1, -1, -1):
                behind[i] = np.logaddexp.reduce([behind[i + 1], *(behind[spans[s][1]] + totals[s] for s in starts[i])])
            outside = np.array([ahead[i] + behind[j] for i, j in spans]) - ahead[n]
            slope = -np.exp(scores + outside[:, None])
            slope[gold >= 0, gold[gold >= 0]] += 1
            step = np.zeros_like(weights)
            np.add.at(step, features, slope[:, None, :])
            step -= decay * weights
            seen += step**2
            weights += rate * step / np.sqrt(seen)
    return SpanModel({f: weights[i] for f, i in number.items()})


def in_parts(stretch: str) -> Iterator[str]:
    """A long stretch in parts of about `PART_CHARS` characters, cut at blanks."""
    at = 0
    while len(stretch) - at > PART_CHARS:
        end = stretch.find(" ", at + PART_CHARS) + 1 or len(stretch)
        yield stretch[at:end]
        at = end
    if at < len(stretch):
        yield stretch[at:]


def sample(docs: DataFrame) -> list[str]:
    """Different stretches of all documents: the first `SAMPLE` by hash of each kind, and of those without any.

    Rare kinds are thus learned however common years, prices or copied texts are.
    """

    def parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        first: dict[str, set] = defaultdict(set)
        for (text,) in rows:
            for a, b in stretches(text or ""):
                for part in in_parts(text[a:b]):
                    row = xxhash.xxh64_intdigest(part.encode()) >> 1, part
                    for kind in set(labels_of(part).values()) or {"none" if SIGN.search(part) else "letters"}:
                        first[kind].add(row)
                        if len(first[kind]) > 10 * SAMPLE:
                            first[kind] = set(sorted(first[kind])[:SAMPLE])
        for kind, found in first.items():
            yield from ((kind, *row) for row in sorted(found)[:SAMPLE])

    found = map_rows(docs.select("text"), parts, "kind string, hash long, part string").distinct()
    place = F.row_number().over(Window.partitionBy("kind").orderBy("hash", "part"))
    chosen = found.withColumn("place", place).where(F.col("place") <= SAMPLE).select("hash", "part").collect()
    return [part for _, part in sorted(set(map(tuple, chosen)))]


def trained_on(docs: DataFrame) -> SpanModel:
    return train(sample(docs))


def find_spans(text: str | None, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """Base spans, and all spans: the model's are added where they touch no base span."""
    base = base_spans(text or "")
    if not text or not OPENING.search(text):
        return base, base
    more = [s for s in model.find(text) if not any(s[1] < b and a < s[2] for _, a, b in base)]
    return base, sorted(base + more, key=lambda s: (s[1], KINDS.index(s[0])))


SPANS = "array<struct<kind:string,first:int,last:int>>"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with `base_spans` and `spans` (kind, first character, end).

    Null and empty texts have none. Repeated rows are read alike; columns of the added names
    are replaced. A worker holds the units of one stretch, and of the spans only those that score. Where no text gives examples the model adds nothing.
    """
    model = trained_on(docs)
    return add_columns(docs, ["text"], lambda text: find_spans(text, model), f"base_spans {SPANS}, spans {SPANS}")


def redact(text: str | None, spans: list[Span]) -> str | None:
    """A text with each span, or run of overlapping spans, replaced by its kind in brackets."""
    out, at = [], 0
    for kind, first, last in spans:
        if first >= at:
            out += [text[at:first], f"[{kind}]"]
        at = max(at, last)
    return "".join(out) + text[at:] if out else text


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with all found spans replaced in `text`; null texts stay null."""
    model = trained_on(docs)
    columns = docs.columns
    redacted = add_columns(docs, ["text"], lambda text: (redact(text, find_spans(text, model)[1]),), "text string")
    return redacted.select(*(redacted[f"`{c}`"] for c in columns))
