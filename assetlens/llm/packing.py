"""Packing of tokenised documents into training windows with minimum bin slack.

Every task packs the documents of its own partition, so no row is shuffled. A
document longer than a window fills whole windows by itself. The remaining
lengths form a multiset; for each window, starting from the longest remainder, a
bitset dynamic programme over subset sums finds the lengths that come closest to
the capacity, and backtracking gives how many of each to take. Only if no choice
fills the window is a document cut to fill the rest.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from assetlens.llm.text import slices
from assetlens.llm.tokens import TokenEncoder

CAPACITY = 2048
END_ID = 1
BLOCK_TOKENS = 4_000_000  # tokens a task holds before it packs them
BATCH_PIECES = 10_000  # pieces, or tokens if they are returned, after which a task hands on its rows
BATCH_TOKENS = 1_000_000

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long")


def fill(counts: np.ndarray, target: int) -> dict[int, int]:
    """How many items of each length to take so that their sum comes closest to ``target`` from below.

    ``counts[n]`` is the number of items of length ``n``. Bit ``s`` of ``reach``
    is set if some choice sums to ``s``; the states before each step are kept
    to find the choice again.
    """
    reach, mask, steps = 1, (1 << (target + 1)) - 1, []
    lengths = np.flatnonzero(counts[:target + 1])[::-1]
    for length in lengths.tolist():
        left, take = min(int(counts[length]), target // length), 1
        while left and not reach >> target:
            part = min(take, left)
            steps.append((length, part, reach))
            reach |= (reach << (part * length)) & mask
            left, take = left - part, take * 2
        if reach >> target:
            break
    rest, chosen = reach.bit_length() - 1, {}
    for length, part, before in reversed(steps):
        if not before >> rest & 1:
            rest -= part * length
            chosen[length] = chosen.get(length, 0) + part
    return chosen


class Packer:
    """Assigns pieces of documents to windows; ``windows`` yields each window as a list of (document, start, length)."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.items: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        self.counts = np.zeros(capacity + 1, np.int64)
        self.total = 0

    def _put(self, doc: int, start: int, length: int) -> None:
        if length:
            self.items[length].append((doc, start))
            self.counts[length] += 1
            self.total += length

    def _take(self, length: int) -> tuple[int, int, int]:
        self.counts[length] -= 1
        self.total -= length
        return *self.items[length].pop(), length

    def windows(self, docs: list[int], sizes: list[int], last: bool) -> Iterator[list[tuple[int, int, int]]]:
        """Pack more documents; what does not fill a window waits for the next call unless this is the ``last``."""
        for doc, size in zip(docs, sizes):
            whole = size - size % self.capacity
            for start in range(0, whole, self.capacity):
                yield [(doc, start, self.capacity)]
            self._put(doc, whole, size - whole)
        while self.total >= self.capacity:
            longest = int(np.flatnonzero(self.counts)[-1])
            self.counts[longest] -= 1
            chosen = fill(self.counts, self.capacity - longest)
            self.counts[longest] += 1
            chosen[longest] = chosen.get(longest, 0) + 1
            slack = self.capacity - sum(n * k for n, k in chosen.items())
            # A choice that fills the window serves as often as there are items for it.
            times = 1 if slack else min(int(self.counts[n]) // k for n, k in chosen.items())
            for _ in range(times):
                window = [self._take(n) for n, k in chosen.items() for _ in range(k)]
                if slack:
                    window.append(self._cut(slack))
                yield window
        if last:
            yield from self._tail()

    def _cut(self, length: int) -> tuple[int, int, int]:
        """The first ``length`` tokens of the longest item, whose rest stays; every item left is longer."""
        doc, start, size = self._take(int(np.flatnonzero(self.counts)[-1]))
        self._put(doc, start + length, size - length)
        return doc, start, length

    def _tail(self) -> Iterator[list[tuple[int, int, int]]]:
        """The last tokens, less than a window, in windows of powers of two, which need no padding."""
        while self.total:
            room, window = 1 << (self.total.bit_length() - 1), []
            while room:
                longest = int(np.flatnonzero(self.counts)[-1])
                piece = self._take(longest) if longest <= room else self._cut(room)
                window.append(piece)
                room -= piece[2]
            yield window


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID,
                   with_ids: bool = False) -> DataFrame:
    """Tokenise whole ``docs`` (``doc_id``, ``text``) and pack them into windows of at most ``capacity`` tokens.

    Returns a row per piece: the document, the piece's first token in it, its
    length, the CRC-32 of its ids (little-endian unsigned 32-bit), the document's
    tokens with the closing ``end_id``, and the piece's window and offset there.
    ``with_ids`` adds the ids themselves as ``token_ids``. Pieces of a window
    follow each other without gaps. Windows are full, save those that hold the
    last tokens of a partition: their sizes are powers of two.

    A null or empty text gives one token. Rows that repeat a ``doc_id`` are packed
    each by itself. Other columns are ignored. ``tokenizer_path`` names the JSON
    file of a byte-level BPE tokenizer (default: ``byte_bpe_50k.json`` in
    ``$TOKENIZER_DIR``), which only the session's own process reads. The windows depend on
    the rows' partitions and order: store the result of a shuffle before packing it.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, packer = TokenEncoder(tokenizer_json), Packer(capacity)
        held: dict[int, tuple[int | None, np.ndarray]] = {}
        number, sequence = 0, TaskContext.get().partitionId() << 33

        def flush(fresh: list[int], last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, sequence
            rows: list[list] = [[] for _ in range(7)]
            ids, size = [], 0
            for window in packer.windows(fresh, [len(held[i][1]) for i in fresh], last):
                offset = 0
                for doc, start, length in window:
                    name, tokens = held[doc]
                    piece = tokens[start:start + length]
                    for column, value in zip(rows, (name, start, length, zlib.crc32(piece.tobytes()), len(tokens), sequence, offset)):
                        column.append(value)
                    if with_ids:
                        ids.append(piece)
                        size += length
                    offset += length
                sequence += 1
                if len(rows[0]) >= BATCH_PIECES or size >= BATCH_TOKENS:
                    yield _batch(rows, ids, with_ids)
                    rows, ids, size = [[] for _ in range(7)], [], 0
            if rows[0]:
                yield _batch(rows, ids, with_ids)
            waiting = {doc for items in packer.items for doc, _ in items}
            held = {doc: held[doc] for doc in waiting}

        fresh, tokens_held = [], 0
        for batch in batches:
            at = 0
            names = batch.column(0)
            for part in slices(batch.column(1)):
                for tokens in encoder.encode(part, end_id):
                    held[number] = names[at].as_py(), tokens.copy()
                    fresh.append(number)
                    tokens_held += len(tokens)
                    number, at = number + 1, at + 1
                if tokens_held >= BLOCK_TOKENS:
                    yield from flush(fresh, False)
                    fresh, tokens_held = [], 0
        yield from flush(fresh, True)

    schema = PIECE_SCHEMA + (", token_ids array<int>" if with_ids else "")
    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def _batch(rows: list[list], ids: list[np.ndarray], with_ids: bool) -> pa.RecordBatch:
    names = [column.split()[0] for column in PIECE_SCHEMA.split(", ")]
    columns = [pa.array(column, pa.int64()) for column in rows]
    if with_ids:
        names.append("token_ids")
        ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
        columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).view(np.int32))))
    return pa.RecordBatch.from_arrays(columns, names=names)
