"""Unigram encoding and decoding of text over a vocabulary of scored pieces.

A double-array trie of the pieces finds all candidates at every position, and
Viterbi search picks the segmentation of the highest total log score. Characters
that no piece covers become their UTF-8 bytes, so every text decodes exactly.
"""

from __future__ import annotations

import math
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fundlens.llm.tokens import segments

#: How much less an unknown character scores than the worst piece.
UNKNOWN_PENALTY = 10.0
KEPT_WORDS = 500_000
#: Longer words are not remembered, and searched in windows of so many bytes.
KEPT_CHARS = 64
LONG_WINDOW = 1 << 16
_MARKER = "▁"
_WINDOW = 2048
# White space opens a piece and never follows another character inside one.
_WORD = re.compile(" *[^ ]+| +")


@dataclass
class Trie:
    """Double-array trie: the child of node n for byte b is base[n] + b, if check there is n."""

    base: np.ndarray
    check: np.ndarray
    #: The piece that ends at a node, or -1.
    piece: np.ndarray


def build_trie(pieces: dict[bytes, int]) -> Trie:
    children: list[dict[int, int]] = [{}]
    ends = [-1]
    for key, number in pieces.items():
        node = 0
        for b in key:
            if b not in children[node]:
                children[node][b] = len(children)
                children.append({})
                ends.append(-1)
            node = children[node][b]
        ends[node] = number
    size = len(children) + 2 * _WINDOW
    base, check, piece = (np.full(size, fill, np.int32) for fill in (0, -1, -1))
    used = np.zeros(size, bool)
    used[0] = True
    place, free = {0: 0}, 1
    for node, own in enumerate(children):
        at = place.pop(node)
        piece[at] = ends[node]
        if not own:
            continue
        codes = np.array(sorted(own))
        while used[free]:
            free += 1
        start = max(1, free - int(codes[0]))
        while True:
            if start + _WINDOW + 256 >= len(used):
                grown = len(used)
                base, check, piece = (np.append(x, np.full(grown, fill, np.int32))
                                      for x, fill in ((base, 0), (check, -1), (piece, -1)))
                used = np.append(used, np.zeros(grown, bool))
            # Look at a whole window of starts at once.
            taken = np.logical_or.reduce([used[start + c:start + c + _WINDOW] for c in codes])
            first = int(taken.argmin())
            if not taken[first]:
                start += first
                break
            start += _WINDOW
        base[at] = start
        used[start + codes] = True
        check[start + codes] = at
        for b, child in own.items():
            place[child] = start + b
    return Trie(base, check, piece)


class UnigramCodec:
    """Encodes words in bulk and remembers their ids; decodes by joining the pieces' bytes.

    `pieces` gives each piece's bytes, with a space for the white-space marker,
    and its log score. `byte_ids` has the ids of the 256 single bytes. As usual,
    a space is put before the text, and decoding takes it away.
    """

    def __init__(self, pieces: dict[bytes, tuple[int, float]], byte_ids: list[int]):
        self._trie = build_trie({piece: number for piece, (number, _) in pieces.items()})
        size = max([*byte_ids, *(number for number, _ in pieces.values())]) + 1
        self._scores = np.zeros(size, np.float64)
        self._surface = [b""] * size
        for piece, (number, score) in pieces.items():
            self._scores[number], self._surface[number] = score, piece
        for b, number in enumerate(byte_ids):
            self._surface[number] = bytes([b])
        self._unknown = min((score for _, score in pieces.values()), default=0.0) - UNKNOWN_PENALTY
        self._byte_ids = byte_ids
        self._longest = max([4, *map(len, pieces)])
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers. An empty text has none."""
        split = [[w for part in segments(f" {text}") for w in _WORD.findall(part)] if text else [] for text in texts]
        if len(self._known) > KEPT_WORDS:
            self._known.clear()
        new = {w for words in split for w in words if w not in self._known}
        long = {w: self._search_long(w.encode()) for w in new if len(w) > KEPT_CHARS}
        new = [w for w in new if len(w) <= KEPT_CHARS]
        if new:
            self._known.update(zip(new, self._search([w.encode() for w in new])))
        return [b"".join(long[w] if len(w) > KEPT_CHARS else self._known[w] for w in words) for words in split]

    def _search(self, encoded: list[bytes]) -> list[bytes]:
        """The ids of words."""
        first, back, chosen = self._forward(encoded)
        return [self._ids(word, start, len(word), back, chosen) for start, word in zip(first.tolist(), encoded)]

    def _search_long(self, word: bytes) -> bytes:
        """The ids of a word of any length, found window by window.

        No piece reaches over more than its own length, so the best path to the
        end leaves a window from one of its last positions. Where the paths to
        all of these have met, the best path is known, and the next window
        starts there.
        """
        out, at, size = [], 0, LONG_WINDOW
        while at < len(word):
            end = min(at + size, len(word))
            while end < len(word) and word[end] & 0xC0 == 0x80:
                end -= 1
            window = word[at:end]
            _, back, chosen = self._forward([window])
            stop = len(window)
            if end < len(word):
                last = range(max(1, stop - self._longest + 1), stop + 1)
                open_ends = {p for p in last if p == stop or window[p] & 0xC0 != 0x80}
                while len(open_ends) > 1:
                    stop = max(open_ends)
                    open_ends.remove(stop)
                    open_ends.add(back[stop])
                stop = open_ends.pop()
                if not stop:
                    size *= 2
                    continue
            out.append(self._ids(window, 0, stop, back, chosen))
            at, size = at + stop, LONG_WINDOW
        return b"".join(out)

    def _ids(self, word: bytes, start: int, length: int, back: list[int], chosen: list[int]) -> bytes:
        """The packed ids on the best path to a position of a word that begins at `start` of the arrays."""
        at, ids = start + length, []
        while at > start:
            before = back[at]
            if chosen[at] >= 0:
                ids.append(chosen[at])
            else:
                ids += [self._byte_ids[b] for b in reversed(word[before - start:at - start])]
            at = before
        ids.reverse()
        return struct.pack(f"<{len(ids)}I", *ids)

    def _forward(self, encoded: list[bytes]) -> tuple[np.ndarray, list[int], list[int]]:
        """Viterbi over all words side by side, one position of every word at a time.

        Returns where each word begins, and for every position where the best
        last piece begins and which one it is (-1 for a character's bytes).
        """
        # A zero byte ends each word: no piece goes on over it.
        data = np.frombuffer(b"\0".join(encoded) + b"\0", np.uint8).astype(np.int64)
        lengths = np.array([len(w) for w in encoded])
        first = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
        inside = np.arange(len(data)) - np.repeat(first, lengths + 1)
        is_start = (data & 0xC0) != 0x80
        is_start[first + lengths] = False
        starts = np.flatnonzero(is_start)
        width = np.where(data < 0xC0, 1, np.where(data < 0xE0, 2, np.where(data < 0xF0, 3, 4)))

        trie, froms, tos, numbers = self._trie, [], [], []
        node, begin, at, lone = np.zeros(len(starts), np.int64), starts, starts, np.zeros(len(data), bool)
        while len(begin):
            child = trie.base[node] + data[at]
            live = (trie.check[child] == node) & (data[at] != 0)
            node, begin, at = child[live], begin[live], at[live] + 1
            found = trie.piece[node] >= 0
            froms.append(begin[found])
            tos.append(at[found])
            numbers.append(trie.piece[node[found]].astype(np.int64))
            lone[begin[found][at[found] - begin[found] == width[begin[found]]]] = True
        missing = starts[~lone[starts]]
        froms.append(missing)
        tos.append(missing + width[missing])
        numbers.append(np.full(len(missing), -1))
        source, target, number = map(np.concatenate, (froms, tos, numbers))
        score = np.where(number < 0, self._unknown, self._scores[number])

        order = np.argsort(inside[source], kind="stable")
        source, target, number, score = source[order], target[order], number[order], score[order]
        if len(encoded) == 1:
            # A long word by itself has one start at each position, so plain steps are faster.
            return first, *_best_path(len(data), source.tolist(), target.tolist(), number.tolist(), score.tolist())
        bounds = np.flatnonzero(np.diff(inside[source])) + 1
        best, back, chosen = np.full(len(data), -np.inf), np.zeros(len(data), np.int64), np.zeros(len(data), np.int64)
        best[first] = 0.0
        for a, b in zip([0, *bounds], [*bounds, len(source)]):
            # Each word has one start here, so all targets differ. Ties keep the earlier start.
            total = best[source[a:b]] + score[a:b]
            better = total > best[target[a:b]]
            t = target[a:b][better]
            best[t], back[t], chosen[t] = total[better], source[a:b][better], number[a:b][better]

        return first, back.tolist(), chosen.tolist()

    def decode(self, ids: bytes) -> str:
        """The text of packed ids."""
        text = b"".join(map(self._surface.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.decode("utf-8", "replace").removeprefix(" ")


def _best_path(size: int, sources: list[int], targets: list[int], numbers: list[int],
               scores: list[float]) -> tuple[list[int], list[int]]:
    """Where the best last piece to each position of one word begins, and which one it is. Ties keep the earlier start."""
    best, back, chosen = [-math.inf] * size, [0] * size, [0] * size
    best[0] = 0.0
    for source, target, number, score in zip(sources, targets, numbers, scores):
        total = best[source] + score
        if total > best[target]:
            best[target], back[target], chosen[target] = total, source, number
    return back, chosen


def read_pieces(path: str) -> tuple[dict[bytes, tuple[int, float]], list[int]]:
    """Pieces with log scores and the byte pieces of a SentencePiece model file.

    The file of a merge vocabulary holds ranks instead of scores. By Zipf's law
    a piece's frequency falls with its rank, so its log score is minus the
    logarithm of the rank.
    """
    model = SentencePieceProcessor(model_file=path)
    numbers = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    usable = [i for i in numbers if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                                         or model.is_unused(i))]
    ranked = min((model.get_score(i) for i in usable), default=0.0) < -1000
    log_score = lambda s: -math.log1p(-s) if ranked else s
    return {model.id_to_piece(i).replace(_MARKER, " ").encode(): (i, log_score(model.get_score(i)))
            for i in usable}, byte_ids


#: Codecs that stay with a worker process, so that its tasks share the words seen before.
_CODECS: dict[str, UnigramCodec] = {}


@lru_cache(maxsize=2)
def load_codec(path: str) -> UnigramCodec:
    """The codec of a model file, built once and sent to the executors with each job."""
    return UnigramCodec(*read_pieces(path))


def encode_texts(documents: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every whole text as piece ids: doc_id and ids (little-endian unsigned 32-bit).

    Missing texts count as empty. Rows that share an id are encoded each.
    """
    sent = load_codec(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _CODECS.setdefault(model_path, sent)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = codec.encode([text or "" for text in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids binary")


def decode_texts(encoded: DataFrame, model_path: str) -> DataFrame:
    """Every row of `encode_texts` with its text again: doc_id, ids and text."""
    sent = load_codec(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _CODECS.setdefault(model_path, sent)
        for batch in batches:
            texts = pa.array([codec.decode(ids.as_py()) for ids in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")
