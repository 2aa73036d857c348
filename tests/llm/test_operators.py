"""Corpus operators on small made-up documents, odd rows among them, against plain versions."""

import os
import random
import re
import zlib
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from chainfold.llm import ans, decontamination, personal_data, simhash, toxicity
from chainfold.llm.packing import first_fit_decreasing, pack_documents
from chainfold.llm.quality import fewer_than, judge, split_strata
from chainfold.llm.sharding import hilbert_index, hilbert_shards
from chainfold.llm.token_counts import count_tokens, counter
from chainfold.llm.token_files import read_token_files, write_token_files
from chainfold.llm.tokens import encoder
from chainfold.llm.toxicity import score_toxicity
from chainfold.llm.url_lists import listed_at_fetch
from chainfold.sources.store import new_run_dir

WORDS = "the river ran past old mills and then under seven bridges toward grey open water".split()
FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rnd: random.Random, n: int) -> str:
    return " ".join(rnd.choice(WORDS) + rnd.choice(["", "", ",", "s", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list:
    """Invented texts: ordinary, repeated, null, empty, blank, one word, and one very long."""
    rnd = random.Random(5)
    ordinary = [sentence(rnd, rnd.randint(60, 400)) for _ in range(40)]
    return [*ordinary, ordinary[0], ordinary[0], None, "", " \n ", "word", "é ß 中文  x<|endoftext|>", sentence(rnd, 9000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts as documents, the last two rows repeating an id and lacking one."""
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, texts[1], None, None, None)], COLUMNS)


def path_of(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(name: str, text) -> list[int]:
    return Tokenizer.from_file(path_of(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_ids_and_counts_equal_the_library_on_any_text(name):
    tokenizer, rnd = Tokenizer.from_file(path_of(name)), random.Random(1)
    parts = [" ", "  ", "\n", "\t", " ", "a", "The", "é", "é", "İ", "ß", "Σ", "12", "'s", "'", ".", ",", "!!", "中", "😀", "<|endoftext|>", "<|", "\x1c", "ſ", "½", "\r\n"]
    for _ in range(5000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 9)))
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder(path_of(name)).encode(text), "<u4").tolist() == ids, repr(text)
        assert counter(path_of(name)).count(text) == len(ids), repr(text)


def test_counts_replace_a_clashing_column(docs, texts):
    rows = count_tokens(docs.withColumnRenamed("n_chars", "N_Tokens"), path_of(FILES[1]), limit=100).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        n = len(library_ids(FILES[1], r.text))
        assert (r.n_tokens, r.over_limit, r.n_bytes) == (n, n > 100, len((r.text or "").encode()))


def test_numeral_coder_round_trip_from_any_checkpoint():
    rng = np.random.default_rng(0)
    for n in (0, 1, 2047, 2049, 200_000):
        ids = np.minimum(rng.zipf(1.2, n), 49_000).astype(np.uint32)
        table = ans.table(ans.scaled(np.bincount(ids, minlength=49_408)))
        block = ans.encode(ids, table)
        assert (ans.decode(block, table) == ids).all()
        assert (ans.decode(block, table, n // 2, n // 2 + 50) == ids[n // 2 : n // 2 + 50]).all()
    with pytest.raises(ValueError, match="checksum"):
        ans.decode(block | {"words": b"\0" + block["words"][1:]}, table)


def test_token_files_return_every_document_in_order(spark, docs):
    path = new_run_dir(spark, "token-files-test")
    write_token_files(docs, path, path_of(FILES[1]), end_id=2)
    found = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in docs.collect()), key=lambda d: -1 if d is None else d)
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in found]
    assert [r.start for r in found] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    assert sorted(ids) == sorted([*library_ids(FILES[1], r.text), 2] for r in docs.collect())


def test_first_fit_decreasing_equals_the_plain_search():
    rnd = random.Random(2)
    for _ in range(200):
        sizes = [rnd.randint(1, 20) for _ in range(rnd.randint(0, 40))]
        room, expected = [20] * len(sizes), []
        for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
            b = next(b for b, free in enumerate(room) if free >= sizes[i])
            expected.append((i, b, 20 - room[b]))
            room[b] -= sizes[i]
        assert first_fit_decreasing(sizes, 20) == expected


def test_packed_pieces_hold_every_id_once(docs):
    pieces, whole, full = pack_documents(docs, path_of(FILES[0]), length=128).collect(), defaultdict(list), defaultdict(list)
    for p in pieces:
        whole[p.doc_id].append(p)
        full[p.sequence_id].append((p.offset, p.length))
    for spans in full.values():
        ends = np.cumsum([0, *(n for _, n in sorted(spans))])
        assert [o for o, _ in sorted(spans)] == ends[:-1].tolist() and ends[-1] <= 128
    for r in docs.collect():
        if r.doc_id:  # ids that occur once
            ids = b"".join(p.ids for p in sorted(whole[r.doc_id], key=lambda p: p.start))
            assert np.frombuffer(ids, "<u4").tolist() == [*library_ids(FILES[0], r.text), 0]


def test_binomial_bound_and_verdicts(spark, docs):
    assert fewer_than(0, 100, 0.05) == pytest.approx(0.95**100)
    assert fewer_than(100, 100, 0.05) == 1
    rnd = random.Random(3)
    good = [(i, sentence(rnd, 200), "en") for i in range(900)]
    junk = [(i, " ".join(w + "###" for w in sentence(rnd, 200).split()), "en") for i in range(900, 960)]
    labels = spark.createDataFrame([(i, int(i < 900)) for i in range(960)], "doc_id long, quality int")
    judged = judge(spark.createDataFrame(good + junk, "doc_id long, text string, lang string"), labels).collect()
    assert sum(not r.kept for r in judged if r.doc_id < 900) <= 9 + sum(r.base_failed for r in judged)
    assert not any(r.kept for r in judged if r.doc_id >= 900)
    odd = judge(docs, labels.limit(0)).collect()  # no labels: the base rule alone
    assert len(odd) == docs.count() and all(r.kept != r.base_failed for r in odd)


def test_small_strata_are_tested_together(spark):
    rnd = random.Random(9)  # junk and labels are made up for the test
    langs = ["en"] * 900 + ["de", "fr", "es"] * 300
    good = [(i, sentence(rnd, 100), lang) for i, lang in enumerate(langs)]
    junk = [(i, " ".join(w + "###" for w in sentence(rnd, 100).split()), lang) for i, lang in enumerate(["en", "de", "fr", "es", "it", None], 1800)]
    labels = spark.createDataFrame([(i, int(i < 1800)) for i in range(1804)], "doc_id long, quality int")
    judged = judge(spark.createDataFrame(good + junk, "doc_id long, text string, lang string"), labels).collect()
    assert not any(r.kept for r in judged if r.doc_id >= 1800)
    assert sum(not r.kept and not r.base_failed for r in judged if r.doc_id < 1800) <= 18
    assert split_strata([5000, 900, 5], 0.01, 0.05)[0] == 1  # five documents show nothing, so the next stratum joins them
    assert split_strata([], 0.01, 0.05)[0] == split_strata([20, 5], 0.01, 0.05)[0] == 0


def test_links_connect_exactly_what_close_pairs_connect(spark):
    rng = np.random.default_rng(4)
    prints = set(rng.integers(-(2**63), 2**63 - 1, 150).tolist())
    for p in list(prints)[:50]:  # chains of near fingerprints
        for _ in range(4):
            for b in rng.choice(63, rng.integers(1, 5), replace=False).tolist():
                p ^= 1 << b
            prints.add(p)
    prints = sorted(prints)
    root = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 3 and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    df = spark.createDataFrame([(i, i, p) for i, p in enumerate(prints)], "row long, doc_id long, print long")
    first = {}
    for i, p in enumerate(prints):
        first.setdefault(root[p], i)
    found = simhash.grouped(df, 3, new_run_dir(spark, "links-test")).collect()
    assert {r.row: r.component_id for r in found} == {i: first[root[p]] for i, p in enumerate(prints)}


def test_one_of_each_near_duplicate_stays(docs, texts):
    def plain(text) -> int:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    ascii_texts = [t for t in texts if t is None or t.isascii()]
    assert [simhash.fingerprint(t) % 2**64 for t in ascii_texts] == [plain(t) for t in ascii_texts]
    kept = simhash.drop_near_duplicates(docs).collect()
    assert kept[0].asDict().keys() == set(docs.columns)
    assert len(kept) == len({simhash.fingerprint(t) for t in texts})


def test_contamination_equals_the_plain_search_in_any_blocks(spark, docs, texts, monkeypatch):
    items = [(1, texts[3][:150]), (2, "Old mills!"), (3, None), (4, ""), (5, texts[3][:150]), (None, texts[5][40:200])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        words = re.findall(r"[a-z0-9]+", (text or "").lower())
        for i in range(len(words) - min(10, len(words)) + 1 if words else 0):
            windows[tuple(words[i : i + 10])].add(item)
    for size in (10**6, 20):
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", size)
        for r in decontamination.find_contamination(docs, benchmark).collect():
            words = [w.decode() for w in decontamination.words(r.text)]
            hit, found = set(), set()
            for n in {len(w) for w in windows}:
                for i in range(len(words) - n + 1):
                    if tuple(words[i : i + n]) in windows:
                        hit.update(range(i, i + n))
                        found |= windows[tuple(words[i : i + n])]
            assert set(r["items"]) == found and {i for s in r.hit_spans for i in range(s["first"], s["last"])} == hit
    assert decontamination.remove_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_personal_data_is_found_and_replaced(spark):
    # all addresses, numbers and secrets are made up for the test
    rnd = random.Random(6)
    rows = []
    for i in range(80):
        secret = "".join(rnd.choice("0123456789abcdef") for _ in range(40))
        rows.append((i, f'write to a.b{i}@mail.example.com or +1 (555) 555-0{100 + i} from 10.0.0.{i}, token = "{secret}" end', secret))
    rows += [(80, None, ""), (81, "", ""), (82, "version 3. of 4111111111111111 and 4111111111111112", "")]
    df = spark.createDataFrame(rows, "doc_id long, text string, secret string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(df).collect()}
    assert [s.kind for s in found[5].base_spans] == ["email", "phone", "ip"]
    assert [s.kind for s in found[82].base_spans] == ["card"] and not found[80].spans
    caught = sum(any(r.text[s["first"] : s["last"]] == r.secret for s in r.spans) for r in found.values() if r.secret)
    assert caught >= 76
    clean = personal_data.redact_personal_data(df.select("doc_id", "text")).where("doc_id < 80").collect()
    assert not any("example.com" in r.text or "555-0" in r.text for r in clean) and "[email] or [phone] from [ip]" in clean[0].text


def test_rare_secrets_are_learned_among_copies_and_years(spark):
    rnd = random.Random(10)  # all secrets are made up for the test

    def secret() -> str:
        return "".join(rnd.choice("0123456789abcdef") for _ in range(40))

    ordinary = [f"{sentence(rnd, 8)} in {rnd.randint(1500, 2020)} {sentence(rnd, 8)}" for _ in range(4000)]
    assigned = [f'{sentence(rnd, 8)} token = "{secret()}" {sentence(rnd, 8)}' for _ in range(30)]
    held_out = [secret() for _ in range(50)]  # given to a name that no label covers
    texts = ordinary + ordinary[:20] * 200 + assigned + [f'{sentence(rnd, 8)} credential = "{s}" {sentence(rnd, 8)}' for s in held_out]
    model = personal_data.trained_on(spark.createDataFrame([(t,) for t in texts], "text string"))
    found = [[t[a:b] for _, a, b in personal_data.find_spans(t, model)[1]] for t in texts[-50:]]
    assert sum(s in f for s, f in zip(held_out, found)) >= 48
    assert sum(bool(personal_data.find_spans(t, model)[1]) for t in ordinary[:500]) <= 5


def test_secrets_without_digits_are_found(spark):
    rnd = random.Random(11)  # all secrets are made up for the test

    def secret(signs: str, n: int) -> str:
        return "".join(rnd.choice(signs) for _ in range(n))

    letters = "abcdefghijkmnopqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ"
    secrets = [secret(letters, rnd.randint(16, 40)) for _ in range(30)] + ["correct-horse-battery-staple", "_tRwqLmZkPvBnHsYd-"]
    usual = [f'{sentence(rnd, 8)} token = "{secret("0123456789abcdef", 40)}" {sentence(rnd, 8)}' for _ in range(40)]
    words = [f"{sentence(rnd, 8)} {w} {sentence(rnd, 8)}" for w in ["responsibilities", '"Rechtsschutzversicherung"', "state-of-the-art"] * 20]
    texts = [f"{sentence(rnd, 8)} password: '{s}' {sentence(rnd, 8)}" for s in secrets]
    for sample in (usual + words, texts + words):  # learned from secrets with digits, or from these alone
        model = personal_data.trained_on(spark.createDataFrame([(t,) for t in sample], "text string"))
        found = [[t[a:b] for _, a, b in personal_data.find_spans(t, model)[1]] for t in texts]
        assert found == [[s] for s in secrets]
        assert not any(personal_data.find_spans(t, model)[1] for t in words)


def test_toxicity_on_held_out_documents(spark):
    rnd = random.Random(8)  # a harmless stand-in word marks the documents that count as toxic
    rows = [(i, sentence(rnd, 80) + (" you gronkle " + sentence(rnd, 30)) * (i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    df = spark.createDataFrame([*rows, (400, None, 0), (401, "", 0)], "doc_id long, text string, toxic int")
    scored = score_toxicity(df, df.where("doc_id < 300").select("doc_id", "toxic")).collect()
    held = [r for r in scored if r.doc_id >= 300]
    assert sum(r.predicted == r.toxic for r in held) >= 0.95 * len(held) and all(0 <= r.score <= 1 for r in scored)


def test_toxicity_is_calibrated_on_whole_texts(spark, monkeypatch):
    rnd = random.Random(12)  # a harmless stand-in word marks the documents that count as toxic
    rows = [(i, " ".join(f"{('w', 'gronkle')[i % 2]}{rnd.randrange(10**6)}" for _ in range(2500)), i % 2) for i in range(80)]
    df, seen = spark.createDataFrame(rows, "doc_id long, text string, toxic int"), []
    monkeypatch.setattr(toxicity, "logistic", lambda features, *_: seen.extend(features.tolist()) or np.zeros(9))
    toxic, ordinary, _ = toxicity.train(df, df.select("doc_id", "toxic"))
    whole = [toxicity.distance(toxic, ordinary).features(toxicity.windows(text)) for _, text, _ in rows]
    assert len(seen) == 40 and all(f in whole for f in seen)


def test_shards_are_even_runs_of_the_curve(spark, docs):
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    path = cells[np.argsort(hilbert_index(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()  # each step goes to a neighbour
    slots = defaultdict(list)
    for r in hilbert_shards(docs, 7, ["size", "source", "lang"]).collect():
        slots[r.shard].append(r.slot)
        assert (r.size, r.text_crc32) == (len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode()))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {docs.count() // 7, docs.count() // 7 + 1}
    assert hilbert_shards(docs.limit(0), 7, ["size", "lang"]).count() == 0


def test_lists_count_as_they_stood_at_the_fetch(spark):
    def day(d: int) -> datetime:
        return datetime(2025, 1, d)

    entries = [("Bad.example", day(5), True), ("bad.example", day(10), False), ("x.bad.example", day(8), True), (None, day(1), True)]
    captures = [
        (1, "http://bad.example/", day(4)), (2, "http://a.BAD.example:80/p", day(5)), (3, "https://x.bad.example?q", day(9)),
        (4, "https://x.bad.example", day(11)), (5, "http://bad.example", day(10)), (6, None, day(9)), (7, "no url", day(9)),
        (8, "http://bad.example", None), (9, "http://notbad.example", day(6)),
    ]
    found = listed_at_fetch(
        spark.createDataFrame(captures, "id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "domain string, dated timestamp, listed boolean"),
    )
    assert {r.id: r.listed_domain for r in found.collect() if r.blocked} == {2: "bad.example", 3: "x.bad.example", 4: "x.bad.example"}
