"""Token ids of whole texts, with a cache of the pieces that a byte-level BPE splits them into.

The encoder gives exactly the ids that the tokenizer gives. Texts of Latin
characters are split into pieces with a few numpy passes and each distinct piece
is encoded once; a text with other characters, or with one of the tokenizer's
added tokens such as an end-of-text mark, goes to the tokenizer as it is.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from assetlens.llm.text import buffer_of, mix, powers

LATIN_END = 0x250  # code points below it are classified here
SPACE, LETTER, NUMBER, OTHER = range(4)
MAX_PIECES = 1_000_000  # the cache starts anew beyond this size


def _classes() -> np.ndarray:
    # White space as Unicode defines it: Python's isspace() also counts four control characters.
    spaces = {9, 10, 11, 12, 13, 32, 0x85, 0xA0}
    kinds = {"L": LETTER, "N": NUMBER}
    return np.array([SPACE if c in spaces else kinds.get(unicodedata.category(chr(c))[0], OTHER)
                     for c in range(LATIN_END)], dtype=np.uint8)


def _piece_encoder(tokenizer_json: str) -> tiktoken.Encoding:
    """The same vocabulary for texts whose pieces are separated by NUL characters instead of found by a pattern."""
    # Each byte stands as a printable character in the vocabulary; the others are numbered from 256.
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    parsed = json.loads(tokenizer_json)
    special = {t["content"] for t in parsed.get("added_tokens", ())}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("pieces", pat_str=r"[^\x00]+|\x00", mergeable_ranks=ranks, special_tokens={})


class TokenEncoder:
    """Encodes slices of texts; built from the JSON of a byte-level BPE tokenizer."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [t["content"] for t in json.loads(tokenizer_json).get("added_tokens", ())]
        self.bpe = _piece_encoder(tokenizer_json)
        self.separator = self.bpe.encode_ordinary("\0")[0]
        self.classes = _classes()
        self.values = mix(np.arange(1, LATIN_END + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def encode(self, column: pa.Array, end_id: int) -> list[np.ndarray]:
        """The ids of each text followed by ``end_id``; ``column`` is a large_string array without nulls."""
        raw, offsets = buffer_of(column)
        text = raw.tobytes().decode("utf-8")
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        chars = np.zeros(len(raw) + 1, np.int64)
        np.cumsum((raw & 0xC0) != 0x80, out=chars[1:])
        bounds = chars[offsets]
        foreign = np.zeros(len(points) + 1, np.int64)
        np.cumsum((points >= LATIN_END) | (points == 0), out=foreign[1:])
        known = foreign[bounds[1:]] == foreign[bounds[:-1]]
        for token in self.added:
            at = text.find(token)
            while at >= 0:
                known[np.searchsorted(bounds, at, side="right") - 1] = False
                at = text.find(token, at + 1)
        ids, ends = self._latin(text, np.minimum(points, LATIN_END - 1), bounds, known, end_id)
        out = np.split(ids, ends[:-1]) if len(column) else []
        for i in np.flatnonzero(~known):
            whole = self.tokenizer.encode(text[bounds[i]:bounds[i + 1]], add_special_tokens=False).ids
            out[i] = np.array([*whole, end_id], np.uint32)
        return out

    def _latin(self, text, points, bounds, known, end_id):
        start, end = self.pieces(points, bounds)
        row = np.searchsorted(bounds, start, side="right") - 1
        use = known[row]
        start, end, row = start[use], end[use], row[use]
        up, down = powers(len(points) + 1)
        sums = np.zeros(len(points) + 1, np.uint64)
        np.cumsum(self.values[points] * up[:-1], out=sums[1:])
        codes, keys = pd.factorize(mix((sums[end] - sums[start]) * down[start]))
        self._learn(text, keys, codes, start, end)
        slot = np.searchsorted(self.keys, keys)[codes]
        size = self.size[slot]
        total = np.cumsum(size)
        # Each text is followed by one more id, so its ids move on by the number of texts before it.
        ids = np.full((total[-1] if len(total) else 0) + len(known), end_id, np.uint32)
        steps = np.arange(total[-1] if len(total) else 0)
        ids[steps + np.repeat(row, size)] = self.flat[steps + np.repeat(self.at[slot] - (total - size), size)]
        ends = np.cumsum(np.bincount(row, weights=size, minlength=len(known)).astype(np.int64) + 1)
        return ids, ends

    def pieces(self, points: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece starts and ends.

        A piece is a run of letters, of numbers or of other characters, with one
        space before it if there is one; the rest of the white space; or an English
        contraction.
        """
        n = len(points)
        if not n:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        kind = self.classes[points]
        row_start = np.zeros(n + 1, bool)
        row_start[bounds] = True
        start = row_start[:n].copy()
        start[1:] |= kind[1:] != kind[:-1]
        last_space = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~row_start[1:n])
        start[last_space] = True
        start[last_space[points[last_space] == 32] + 1] = False
        quote = np.flatnonzero((points == 39) & start & ~row_start[1:])
        first = points[quote + 1]
        second = np.where(row_start[quote + 2 - (quote + 2 > n)] | (quote + 2 >= n), 0, points[np.minimum(quote + 2, n - 1)])
        one = np.isin(first, [ord(c) for c in "stmd"])
        two = np.zeros(len(quote), bool)
        for a, b in ("re", "ve", "ll"):
            two |= (first == ord(a)) & (second == ord(b))
        short = quote[one | two]
        start[short + 1] = False
        after = short + np.where(one, 2, 3)[one | two]
        start[after[after < n]] = True
        at = np.flatnonzero(start)
        return at, np.append(at[1:], n)

    def _learn(self, text, keys, codes, start, end) -> None:
        if len(self.keys) > MAX_PIECES:
            self._forget()
        slot = np.searchsorted(self.keys, keys)
        found = np.zeros(len(keys), bool)
        inside = slot < len(self.keys)
        found[inside] = self.keys[slot[inside]] == keys[inside]
        new = np.flatnonzero(~found)
        if not len(new):
            return
        example = np.empty(len(keys), np.int64)
        example[codes] = np.arange(len(codes))
        new = new[np.argsort(keys[new])]
        spans = zip(start[example[new]].tolist(), end[example[new]].tolist())
        ids = self.bpe.encode_to_numpy("".join([text[a:b] + "\0" for a, b in spans]), disallowed_special=())
        ends = np.flatnonzero(ids == self.separator)
        size = np.diff(ends, prepend=-1) - 1
        at = len(self.flat) + ends - size
        self.flat = np.concatenate([self.flat, ids])
        where = np.searchsorted(self.keys, keys[new])
        self.keys = np.insert(self.keys, where, keys[new])
        self.at = np.insert(self.at, where, at)
        self.size = np.insert(self.size, where, size)
