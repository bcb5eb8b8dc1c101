from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from assetlens.llm.packing import CAPACITY, Packer, fill, pack_documents
from assetlens.llm.text import slices
from assetlens.llm.tokens import TokenEncoder


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


ENCODER = TokenEncoder(open(vocabulary(), encoding="utf-8").read())
PLAIN = Tokenizer.from_file(vocabulary())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from(" \n\t'stmdrevlaé09.,"), st.characters(exclude_categories=["Cs"]))), max_size=6))
def test_encoder_gives_the_tokenizers_ids(texts):
    got = [ids.tolist() for part in slices(pa.array(texts, pa.string())) for ids in ENCODER.encode(part, 1)]
    assert got == [PLAIN.encode(t, add_special_tokens=False).ids + [1] for t in texts]


def test_added_tokens_in_a_text_keep_their_ids():
    texts = ["", "a <|endoftext|> b", "plain", "<|endoftext|><|endoftext|>", "", "<|endof", "text|> c", "é\n<|endoftext|>"]
    got = [ids.tolist() for part in slices(pa.array(texts, pa.string())) for ids in ENCODER.encode(part, 1)]
    assert got == [PLAIN.encode(t, add_special_tokens=False).ids + [1] for t in texts]
    assert [PLAIN.token_to_id("<|endoftext|>") in ids for ids in got] == ["<|endoftext|>" in t for t in texts]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 40), max_size=12), st.integers(0, 60))
def test_fill_finds_the_closest_sum(lengths, target):
    counts = np.bincount(lengths, minlength=61)
    sums = {0}
    for n in lengths:
        sums |= {s + n for s in sums if s + n <= target}
    chosen = fill(counts, target)
    assert sum(n * k for n, k in chosen.items()) == max(sums)
    assert all(k <= counts[n] for n, k in chosen.items())


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=30), st.integers(1, 4))
def test_every_token_lies_in_one_window(sizes, calls):
    packer, windows = Packer(16), []
    for call in range(calls):
        docs = list(range(call, len(sizes), calls))
        windows += packer.windows(docs, [sizes[d] for d in docs], call == calls - 1)
    seen = defaultdict(list)
    for window in windows:
        total = sum(length for _, _, length in window)
        assert total <= 16 and total & (total - 1) == 0
        for doc, start, length in window:
            seen[doc] += range(start, start + length)
    assert {d: sorted(v) for d, v in seen.items()} == {d: list(range(n)) for d, n in enumerate(sizes)}


def test_pieces_restore_the_documents(spark):
    texts = {1: "a b c " * 3000, 2: None, 3: "", 4: "Übung 中文", 5: "same words", 6: "same words", None: "no id"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, length string").repartition(2)
    rows = pack_documents(docs, vocabulary(), with_ids=True).collect()
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(np.array(r.token_ids, "<u4").tobytes()) and r.length == len(r.token_ids)
        pieces[r.doc_id].append(r)
        windows[r.sequence_id].append((r.offset, r.length))
    for doc, text in texts.items():
        ids = [i for r in sorted(pieces[doc], key=lambda r: r.start) for i in r.token_ids]
        assert ids == PLAIN.encode(text or "", add_special_tokens=False).ids + [1]
        assert {r.doc_tokens for r in pieces[doc]} == {len(ids)}
    for spans in windows.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= CAPACITY


def test_no_documents_give_no_windows(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary()).count() == 0
