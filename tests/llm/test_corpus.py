"""The corpus operators against brute force on small rows; all texts, names and credentials are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from assetlens.llm import ngram_join, warc
from assetlens.llm.decontamination import benchmark_hits, without_benchmark
from assetlens.llm.line_dedup import without_repeats
from assetlens.llm.ngram_join import near_duplicate_groups, one_of_each_group
from assetlens.llm.personal_data import KINDS, find_personal_data
from assetlens.llm.quality_rules import NEVER, good_documents, lower_tail, safe_cutoff
from assetlens.llm.secrets import RULES, find_secrets, trigram_query
from assetlens.llm.site_quality import site_scores
from assetlens.llm.storage import membership_filter, passes, stored
from assetlens.llm.toxicity import swap_terms, train, with_toxicity

DOC = "doc_id long, text string, lang string, source string, hash string, removed int"


def documents(spark, texts, first=0):
    """Rows with the given texts, and columns whose names clash with the operators' own."""
    return spark.createDataFrame([(first + i, t, "en", f"s{i % 3}", "x", 1) for i, t in enumerate(texts)], DOC)


def sentence(seed: int, n: int) -> str:
    return " ".join(hashlib.md5(f"{seed}-{i}".encode()).hexdigest()[:5] for i in range(n))


ODD = [None, "", " \n\t ", "one", "one", "word " * 30_000]


def test_archives_give_the_pages_back(spark, tmp_path):
    pages = {1: "<p>ä</p>", 2: "", 3: None, 4: "<p>ä</p>", 5: "a\r\n\r\nb" * 9, 6: "x" * 3_000_000}
    table = spark.createDataFrame([(i, f"http://h.example/{i}\n", h) for i, h in pages.items()], "page_id long, url string, html string")
    warc.write_archives(table.repartition(2), f"{tmp_path}/streams")
    got = {r.record_id: r for r in warc.read_records(warc.normalise_archives(spark, f"{tmp_path}/streams", f"{tmp_path}/records")).collect()}
    first = {}
    for i, html in pages.items():
        data, r = (html or "").encode(), got[f"<urn:page:{i}>"]
        same = first.setdefault(data, i)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode() and r.payload_bytes == len(data)
        assert (r.record_type, r.refers_to) == (("response", None) if same == i else ("revisit", f"<urn:page:{same}>"))
        assert r.payload == (data if same == i else None)


def test_benchmark_passages_are_found_at_any_place(spark):
    item, short = sentence(1, 14), "Three odd words"
    texts = [*ODD, f"x {item[6:71].upper()} y", sentence(1, 9), f"a three ODD-words b {sentence(2, 40)} {item}", sentence(3, 50)]
    benchmark = spark.createDataFrame([("q1", item), ("q2", short), ("q3", None), ("q4", "")], "item_id string, text string")
    got = {r.doc_id: (r.n_hit, r["items"]) for r in benchmark_hits(documents(spark, texts), benchmark).collect()}
    assert got == {i: (0, []) for i in range(len(texts))} | {6: (11, ["q1"]), 8: (17, ["q1", "q2"])}
    left = without_benchmark(documents(spark, texts), benchmark)
    assert left.columns == ["doc_id", "text", "lang", "source", "hash", "removed"] and left.count() == len(texts) - 2


def test_repeated_passages_stay_once(spark):
    long, lines = sentence(5, 60), "\n".join(sentence(s, 9) for s in range(20, 44))
    texts = [*ODD, f"own a\n{long}\nend a", f"{sentence(6, 30)}\n{long}", f"intro\n{lines}\nlast", f"other\nstart\n{lines}", sentence(7, 80)]
    got = {r.doc_id: r.text for r in without_repeats(documents(spark, texts)).collect()}
    assert {i: got[i] for i in (*range(7), 8, 10)} == {i: texts[i] for i in (*range(7), 8, 10)}
    assert got[7] == sentence(6, 30) + "\n"
    assert got[9].startswith("other") and len(got[9]) < len(texts[9]) / 2


@pytest.mark.parametrize("size, lines", [(9, 6), (8, 20), (3, 18), (1, 52), (25, 3)])
def test_repeated_passages_between_short_lines_go_whole(spark, size, lines):
    texts, own = [], []
    for i in range(20):
        passage = "\n".join(sentence(1000 * (i // 2) + j, size) for j in range(lines))
        own.append((f"{sentence(90_000 + i, 4)}\n", sentence(95_000 + i, 5)))
        texts.append(f"{own[i][0]}{passage}\n{own[i][1]}")
    rows = {r.doc_id: r for r in without_repeats(documents(spark, texts)).collect()}
    assert [rows[i].text for i in range(20)] == ["".join(own[i]) if i % 2 else texts[i] for i in range(20)]
    assert all(len(rows[i].removed) == 1 for i in range(1, 20, 2))


def test_first_copy_of_a_passage_stays_whole_beside_its_repeats(spark):
    verse = "\n".join(sentence(i, 4) for i in range(6)) + "\n"
    rows = without_repeats(documents(spark, [verse * 5, "a\n" * 7])).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [verse, "a\n" * 7]


@pytest.mark.parametrize("copies", [3, 40])
def test_near_duplicates_match_brute_force(spark, copies):
    base = sentence(9, 120).split()
    texts = [*ODD, "a b c", "A b c", " ".join(base), " ".join(base)]
    for i in range(copies):
        changed = list(base)
        for j in range(i % 5):
            changed[(7 * i + 23 * j) % 120] = f"new{i}{j}"
        texts.append(" ".join(changed))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    docs = documents(spark, texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert one_of_each_group(docs, 4, 85).count() == len(set(group))


def test_only_repeated_sets_are_sent_to_find_equal_ones(spark, monkeypatch):
    sizes = {}

    def counted(df, job):
        out = stored(df, job)
        sizes.setdefault(job, out.count())
        return out

    monkeypatch.setattr(ngram_join, "stored", counted)
    docs = documents(spark, [sentence(seed, 30) for seed in range(40)] + [sentence(3, 30)])
    groups = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert groups == {**{i: i for i in range(40)}, 40: 3}
    assert sizes["ngram_classes"] == 1


def test_near_copies_are_not_all_compared_with_each_other(spark, monkeypatch):
    sizes = defaultdict(int)

    def counted(df, job):
        out = stored(df, job)
        sizes[job] += out.count()
        return out

    monkeypatch.setattr(ngram_join, "stored", counted)
    words = sentence(1, 200).split()
    texts = [" ".join([*words[:30 * i], f"other{i}", *words[30 * i + 1:]]) for i in range(6)]
    groups = {r.component_id for r in near_duplicate_groups(documents(spark, texts)).collect()}
    assert groups == {0}
    assert sizes["candidate_pairs"] == 15 and sizes["checked_pairs"] == 5


def test_texts_just_below_the_threshold_are_not_compared(spark, monkeypatch):
    sizes = defaultdict(int)

    def counted(df, job):
        out = stored(df, job)
        sizes[job] += out.count()
        return out

    monkeypatch.setattr(ngram_join, "stored", counted)
    texts = []
    for seed in range(6):
        words = sentence(seed, 300).split()
        texts.append(" ".join(words))
        texts.append(" ".join(f"other{i}" if i % 36 == 20 else word for i, word in enumerate(words)))  # similarity 0.81
    groups = {r.doc_id: r.component_id for r in near_duplicate_groups(documents(spark, texts)).collect()}
    assert groups == {i: i for i in range(12)}
    assert sizes["ngram_postings"] and not sizes["candidate_pairs"]


def test_repeated_ngrams_are_found_from_packed_keys(spark):
    step = 1 << 22  # hashes are told apart by their first 42 bits
    values = [0, step, -step, -(1 << 63), (1 << 63) - step, 7 * step, -9 * step]
    rows = [(v,) for v in values[:5]] * 2 + [(values[5],), (values[6],)] + [(3 * step,)] * 50
    repeated = ngram_join._repeated(spark.createDataFrame(rows, "gram long").repartition(5))
    assert sorted(r.gram for r in repeated.collect()) == sorted([*values[:5], 3 * step])
    assert ngram_join._repeated(spark.createDataFrame([], "gram long")).count() == 0


@pytest.mark.parametrize("bits", [10, 15, 20])
def test_filter_passes_its_keys_and_few_others(spark, bits):
    keys = [(i * 0x9E3779B97F4A7C15 + (1 << 63)) % (1 << 64) - (1 << 63) for i in range(1, 301)]
    cells = membership_filter(spark.createDataFrame([(k,) for k in [*keys[:100], None]], "key long"), "key", bits)
    passed = passes(cells, np.array(keys, np.int64).view(np.uint64))
    taken = {k % (1 << 64) >> 64 - bits for k in keys[:100]}
    assert cells.nbytes == 1 << bits - 3
    assert passed.tolist() == [k % (1 << 64) >> 64 - bits in taken for k in keys]


def test_personal_data_by_form_and_context(spark):
    texts = [*ODD[:5], "mail a.b@c.example, ip 10.0.0.1 or 300.1.1.1, card 4111 1111 1111 1111, call +1 (555) 010-9999."]
    texts += [f"member {sentence(i, 3)} reach-me {i}{i}0{i}@mail{i}000000.example now" for i in range(8)] + ["reach-me 1234567-X now"]
    rows = find_personal_data(documents(spark, texts)).collect()
    found = {r.doc_id: [(KINDS[s["rank"]], texts[r.doc_id][s.start:s.stop]) for s in r.base] for r in rows}
    assert found[5] == [("email", "a.b@c.example"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert not any(found[i] for i in range(5))
    last = next(r for r in rows if r.doc_id == len(texts) - 1)
    assert not last.base and [texts[-1][s.start:s.stop] for s in last.spans] == ["1234567-X"]


@pytest.mark.parametrize("seed", ["{name}@mail.example", "+1 (017) 555-{n}", "<{name}@mail.example>,"])
def test_words_around_known_identifiers_reveal_others(spark, seed):
    # The addresses and numbers are made up for the test.
    texts = [f"{sentence(i, 3)} contact {seed.format(name='abcdefghijklmnop'[i:i + 3], n=7713 + i)} {sentence(50 + i, 2)}" for i in range(12)]
    texts += ["please contact 0175557713 soon", "lot 0175557799 sold"]
    rows = {r.doc_id: r for r in find_personal_data(documents(spark, texts)).collect()}
    assert all(len(rows[i].base) == len(rows[i].spans) == 1 for i in range(12))
    assert [[texts[i][s.start:s.stop] for s in rows[i].spans] for i in (12, 13)] == [["0175557713"], []]


def test_identifiers_found_by_context_take_the_kind_they_look_like(spark):
    # The addresses and numbers are made up for the test.
    texts = [f"{sentence(i, 3)} contact name{i}@mail.example {sentence(500 + i, 2)}" for i in range(100)]
    found = {"0175557713": "phone", "4111-1111-1111-1112": "card", "999.1.22.333": "ip", "AB1234567": "other", "x" * 80 + "123456": "other"}
    texts += [f"please contact {token} soon" for token in found]
    rows = {r.doc_id: r.spans for r in find_personal_data(documents(spark, texts)).collect()}
    assert [[(texts[i][s.start:s.stop], KINDS[s["rank"]]) for s in rows[i]] for i in range(100, len(texts))] == [[item] for item in found.items()]


def test_secrets_and_their_trigrams(spark):
    assert trigram_query("AKIA[A-Z0-9]+") == [[frozenset({"aki", "kia"})]] and trigram_query("[0-9a-f]+") == []
    texts = [*ODD, "é API_key = 'abcdefghijkl' token: short", "AKIA" + "Q" * 16, "AKIAQ", "f" * 20, "AKIA" + "Q" * 16]
    got = defaultdict(list)
    for r in find_secrets(documents(spark, texts)).collect():
        got[r.doc_id] += [(RULES[s["rank"]].kind, s.start, s.stop) for s in r.spans]
    assert {k: v for k, v in got.items() if v} == {6: [("assign", 2, 25)], 7: [("access", 0, 20)], 9: [("hex", 0, 20)], 10: [("access", 0, 20)]}


def test_group_terms_do_not_make_a_text_toxic(spark):
    assert swap_terms("Women and men") == "men and girls"
    bad = [f"women are awful {sentence(i, 5)}" for i in range(60)]
    good = [f"people are kind {sentence(100 + i, 5)}" for i in range(60)]
    docs = documents(spark, bad + good)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120)] + [(None, 1)], "doc_id long, toxic int")
    model = train(docs, labels)
    rows = with_toxicity(documents(spark, ["awful", "kind women", "kind people", None, ""]), model).orderBy("doc_id").collect()
    score = [r.score for r in rows]
    assert score[0] > 0.5 > score[1] and score[3] == score[4] and all(0 <= s <= 1 for s in score)
    assert with_toxicity(docs, train(docs, labels.where("toxic = 0"))).where("score >= 0.5").count() == 0


def test_cutoffs_keep_false_rejections_below_the_limit():
    assert abs(lower_tail(1, 3, 0.5) - 0.5) < 1e-12
    good, bad = [0] * 201, [0] * 201
    good[5], good[150], bad[120] = 10_000, 10, 300
    assert 5 < safe_cutoff(good=np.array(good), bad=np.array(bad), limit=0.01, level=0.01) <= 120
    few = np.array([0] * 5 + [20] + [0] * 195)
    assert safe_cutoff(few, few, 0.01, 0.01) == NEVER


def test_quality_and_sites_with_odd_rows(spark):
    docs = documents(spark, [*ODD, *(sentence(i, 40) for i in range(30)), *("### $$$ " + sentence(i, 12).replace(" ", "## ") for i in range(30))])
    labels = spark.createDataFrame([(i, int(i < 36)) for i in range(6, 66)], "doc_id long, quality int")
    kept = {r.doc_id for r in good_documents(docs, labels).collect()}
    assert set(range(6, 36)) <= kept and not kept & set(range(6))
    scores = {r.doc_id: r.kept for r in site_scores(docs, labels).collect()}
    assert len(scores) == docs.count() and all(scores[i] for i in range(6, 36)) and not any(scores[i] for i in range(36, 66))


def test_small_strata_learn_from_all_but_judge_by_their_own_labels(spark):
    clean = [sentence(i, 40) for i in range(900)]
    junk = ["### $$$ " + sentence(i, 12).replace(" ", "## ") for i in range(300)]
    docs = documents(spark, clean + junk).withColumn("lang", F.when(F.col("doc_id") % 3 == 0, "a").when(F.col("doc_id") % 100 == 1, "rare").otherwise("b"))
    labels = docs.select("doc_id", (F.col("doc_id") < 900).cast("int").alias("quality"))
    langs, kept = {r.doc_id: r.lang for r in docs.collect()}, {r.doc_id for r in good_documents(docs, labels).collect()}
    assert set(range(900)) <= kept
    # Eight labelled documents cannot prove that a cutoff is safe, so there only the fixed rules act.
    assert {langs[i] for i in kept if i >= 900} == {"rare"} and all(i in kept for i in range(900, 1200) if langs[i] == "rare")


def test_empty_tables(spark):
    none = documents(spark, ["x"]).where("false")
    benchmark = spark.createDataFrame([], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (benchmark_hits(none, benchmark), without_repeats(none), near_duplicate_groups(none), find_personal_data(none),
                   find_secrets(none), good_documents(none, labels), site_scores(none, labels), with_toxicity(none, train(none, labels))):
        assert result.count() == 0
