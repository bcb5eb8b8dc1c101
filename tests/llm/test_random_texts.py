"""Corpus operators against plain Python on random texts; all texts, identifiers and credentials are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from assetlens.llm.decontamination import benchmark_hits
from assetlens.llm.personal_data import KINDS, find_personal_data
from assetlens.llm.quality_rules import measured
from assetlens.llm.secrets import find_secrets

DOC = "doc_id long, text string, lang string"


def random_texts(seed: int, parts: list[str], n: int, most: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(most))) for _ in range(n)]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], DOC).repartition(3)


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_identifiers_by_form(spark):
    parts = ["a", "é", "😀", ".", "-", "@", "+", " ", " ", "(", ")", "0", "4", "17", "255", "256", "10.0.0.1", "b@c.example", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "+1 (017) 555-7713", "%", "_", "\n"]
    texts = random_texts(1, parts, 1500, 30)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, digits: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, digits: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, digits: 12 <= len(digits) <= 19 and luhn(digits)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, digits: 9 <= len(digits) <= 15),
    }
    want = {i: sorted((m.start(), m.end(), kind) for kind, (pattern, valid) in rules.items() for m in re.finditer(pattern, t)
                      if valid(m[0], re.sub("[^0-9]", "", m[0]))) for i, t in enumerate(texts)}
    got = {r.doc_id: sorted((s.start, s.stop, KINDS[s["rank"]]) for s in r.base) for r in find_personal_data(documents(spark, texts)).collect()}
    assert Counter(kind for spans in want.values() for _, _, kind in spans).keys() == rules.keys()
    assert got == want


def test_secrets_by_form(spark):
    parts = ["password", "Token", "api_key", "APIKEY", "secret", "=", ":", " ", "'", '"', "abcdef12", "0123456789abcdef", "AKIA", "QRSTUVWX12", "é", "😀", "\n", "-"]
    texts = random_texts(2, parts, 1500, 25)
    rules = [(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
             (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18), (r"[0-9a-f]+", lambda m: len(m[0]) >= 16)]
    want = {i: sorted((m.start(), m.end(), rank) for rank, (pattern, valid) in enumerate(rules) for m in re.finditer(pattern, t) if valid(m))
            for i, t in enumerate(texts)}
    got = {r.doc_id: sorted((s.start, s.stop, s["rank"]) for s in r.spans if s["rank"] < 3) for r in find_secrets(documents(spark, texts)).collect()}
    assert {rank for spans in want.values() for _, _, rank in spans} == {0, 1, 2}
    assert got == want


def test_benchmark_words(spark):
    texts = random_texts(3, ["a ", "B-", "c, ", "é ", "a\n"], 300, 60)
    items = dict(enumerate(random_texts(4, ["A ", "b ", "c ", "é-"], 40, 16)))

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))

    want = {}
    for i, t in enumerate(texts):
        w, hit, found = words(t), set(), set()
        for item, text in items.items():
            v = words(text)
            windows = {tuple(v[j:j + 10]) for j in range(max(1, len(v) - 9))} if v else set()
            for size in {len(x) for x in windows}:
                for at in range(len(w) - size + 1):
                    if tuple(w[at:at + size]) in windows:
                        hit |= set(range(at, at + size))
                        found.add(str(item))
        want[i] = (len(w), len(hit), sorted(found))
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmark_hits(documents(spark, texts), benchmark).collect()} == want
    assert len({hits for _, hits, _ in want.values()}) > 5


def test_measures_of_texts(spark):
    texts = random_texts(5, ["a", "b ", "é ", "#", "\n", "\t", "|x ", " ", "a b é a b\n", "\r\n"], 600, 40)
    want = {}
    for i, t in enumerate(texts):
        w, lines = re.findall(r"[^\x20\x09-\x0D]+", t), [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(w[j:j + 5]) for j in range(len(w) - 4)]
        often = Counter(windows)
        repeated = {j + k for j, window in enumerate(windows) if often[window] > 1 for k in range(5)}
        want[i] = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(repeated))
    got = {r.doc_id: (r.m.n_words, r.m.word_chars, r.m.n_symbols, r.m.n_dup_lines, r.m.n_repeat_words) for r in measured(documents(spark, texts)).collect()}
    assert got == want and all(any(row[j] for row in want.values()) for j in range(5))
