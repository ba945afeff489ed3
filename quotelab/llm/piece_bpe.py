"""Encoding and decoding with a SentencePiece BPE model, many words at once.

The characters of all new words stand in one flat array. Each round finds the
best-ranked pair of neighbours in every word, merges all places where it stands from
left to right, and closes the gaps; words without a pair are done. Characters that the
model doesn't know become bytes. The library that made the model is only used to read
its pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame

SPACE = "▁"  # stands for a space in pieces
UNKNOWN = " ⁇ "
#: Words that each worker remembers before it starts afresh.
REMEMBERED = 500_000
#: Texts coded at once.
ROWS = 500


class Pieces:
    """The pieces of a model file as plain values, which tasks can be sent."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.text = [model.id_to_piece(i) for i in range(len(model))]
        self.score = [model.get_score(i) for i in range(len(model))]
        self.bytes = [i for i in range(len(model)) if model.is_byte(i)]
        self.unknown, self.begin, self.end = model.unk_id(), model.bos_id(), model.eos_id()
        self.control = [i for i in range(len(model)) if model.is_control(i)]
        if len(self.bytes) != 256:
            raise ValueError("the model has no pieces for single bytes")
        if model.normalize("a  Ａ ") != f"{SPACE}a{SPACE}{SPACE}Ａ{SPACE}":
            raise ValueError("the model changes texts before it cuts them")


class PieceBpe:
    """An encoder and decoder for the pieces of one model."""

    def __init__(self, pieces: Pieces) -> None:
        size = len(pieces.text)
        special = {pieces.unknown, *pieces.control, *pieces.bytes}
        ids = {t: i for i, t in enumerate(pieces.text) if i not in special}
        if any(SPACE in t.lstrip(SPACE) for t in ids):
            raise ValueError("pieces of this model run over several words")

        self.size = size
        self.first = np.arange(size, size + 0x110000)  # unknown characters come after all pieces
        for text, i in ids.items():
            if len(text) == 1:
                self.first[ord(text)] = i
        #: Characters that are in no longer piece: nothing merges across them.
        self.alone = np.ones(0x110000, bool)
        self.alone[list({ord(c) for t in ids if len(t) > 1 for c in t})] = False

        # equal scores have equal ranks; the last rank is that of pairs that never merge
        scores = -np.array(pieces.score + [-np.inf])
        self.rank = np.unique(scores, return_inverse=True)[1]
        self.never = int(self.rank[-1])
        keys, made = [], []
        #: Pieces that are part of one with the same or a better rank.
        self.hasty = np.zeros(size + 1, bool)
        for text, i in ids.items():
            for cut in range(1, len(text)):
                parts = [self._symbol(ids, t) for t in (text[:cut], text[cut:])]
                if None in parts:
                    continue
                keys.append(parts[0] << 32 | parts[1])
                made.append(i)
                for part in parts:
                    if part < size and self.rank[part] >= self.rank[i]:
                        self.hasty[part] = True
        order = np.argsort(keys)
        self.keys, self.made = np.array(keys)[order], np.array(made)[order]

        # Where nothing merges across the longest run of spaces, each such run with a space
        # after it is a word of its own.
        longest = max((len(t) for t in ids if not t.strip(SPACE)), default=0)
        runs = self._merge(np.full(2 * longest + 1, self.first[ord(SPACE)]), np.zeros(2 * longest + 1, int))
        worst = all(pieces.score[i] == min(pieces.score) for t, i in ids.items() if not t.strip(SPACE))
        whole = worst and np.flatnonzero(runs >= 0).tolist() == [0, longest, 2 * longest]
        apart = "".join(c for c in "\n\r\t" if self.alone[ord(c)])
        self.words = re.compile(
            (rf"{SPACE}{{{longest}}}(?={SPACE})|" if whole else "")
            + rf"{SPACE}*[^{SPACE}{apart}]+|{SPACE}+" + (f"|[{apart}]" if apart else "")
        )

        self.byte_ids = np.array(pieces.bytes)
        self.ends = [np.array([i], "<u4").tobytes() for i in (pieces.begin, pieces.end)]
        surface = [t.replace(SPACE, " ").encode() for t in pieces.text]
        for value, i in enumerate(pieces.bytes):
            surface[i] = bytes([value])
        surface[pieces.unknown] = UNKNOWN.encode()
        for i in pieces.control:
            surface[i] = b""
        self.surface = surface
        self.spaced = {i for t, i in ids.items() if t.startswith(SPACE)}
        self.silent = set(pieces.control)
        self.known: dict[str, bytes] = {}

    def _symbol(self, ids: dict[str, int], text: str) -> int | None:
        return int(self.first[ord(text)]) if len(text) == 1 else ids.get(text)

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair merges into, or one past all pieces."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.made[at], self.size)

    def _merge(self, symbol: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The symbols left when no pair remains, at the places where they start; -1
        elsewhere. ``word`` numbers the stretches within which pairs merge."""
        final = np.full(len(symbol), -1)
        place = np.arange(len(symbol))
        pair = np.full(len(symbol), self.size)
        inner = np.flatnonzero(word[1:] == word[:-1])
        pair[inner] = self._pair(symbol[inner], symbol[inner + 1])
        while len(symbol):
            rank = self.rank[pair]
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word)))
            done = best == self.never
            final[place[done]] = symbol[done]
            at = np.flatnonzero((rank == best) & ~done)
            # of places that overlap, every other one merges
            new_run = np.diff(at, prepend=-2) != 1
            run = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            at = at[self._undisturbed(symbol, word, pair, at)]
            symbol[at] = pair[at]
            left = ~done
            left[at + 1] = False
            changed = np.zeros(len(symbol), bool)
            changed[at] = True
            # the symbol before a merged one may itself start at a place that went away
            changed[np.maximum(at - 1, 0)] = True
            changed[np.maximum(at - 2, 0)] = True
            symbol, word, place, pair, changed = (
                x[left] for x in (symbol, word, place, pair, changed)
            )
            again = np.flatnonzero(changed)
            pair[again] = self.size
            again = again[again < len(symbol) - 1]
            again = again[word[again] == word[again + 1]]
            pair[again] = self._pair(symbol[again], symbol[again + 1])
        return final

    def _undisturbed(
        self, symbol: np.ndarray, word: np.ndarray, pair: np.ndarray, at: np.ndarray
    ) -> np.ndarray:
        """Which of the merges can happen at once.

        A merge may make a new pair that ranks no worse than itself. That one comes before
        the merges to the right in its word, which wait for the next round.
        """
        go = np.ones(len(at), bool)
        hasty = np.flatnonzero(self.hasty[pair[at]])
        if not len(hasty):
            return go
        where, piece = at[hasty], pair[at[hasty]]
        before, after = np.maximum(where - 1, 0), np.minimum(where + 2, len(symbol) - 1)
        left = symbol[before]
        joined = (hasty > 0) & (at[hasty - 1] == where - 2)
        left = np.where(joined, pair[at[hasty - 1]], left)
        rank = self.rank[piece]
        early = (self.rank[self._pair(left, piece)] <= rank) & (word[before] == word[where]) & (where > 0)
        early |= (
            (self.rank[self._pair(piece, symbol[after])] <= rank)
            & (word[after] == word[where])
            & (after == where + 2)
        )
        early = hasty[early]
        if len(early):
            owner = word[at]
            words, first = np.unique(owner[early], return_index=True)
            last = np.full(int(owner[-1]) + 1 - int(owner[0]), len(at))
            last[words - owner[0]] = early[first]
            go = np.arange(len(at)) <= last[owner - owner[0]]
        return go

    def _learn(self, words: list[str]) -> None:
        """Encode words and remember their ids as little-endian 32-bit integers."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        ends = np.cumsum([len(w) for w in words])
        new = np.zeros(len(codes), bool)
        new[ends[:-1]] = True
        apart = self.alone[codes]
        new |= apart
        new[1:] |= apart[:-1]
        final = self._merge(self.first[codes], np.cumsum(new))
        # unknown characters take one id for each of their bytes
        unknown = final >= self.size
        width = (final >= 0).astype(np.int64)
        char = codes[unknown]
        width[unknown] = 1 + (char > 0x7F) + (char > 0x7FF) + (char > 0xFFFF)
        ids = np.repeat(final, width)
        raw = "".join(map(chr, char.tolist())).encode()
        ids[ids >= self.size] = self.byte_ids[np.frombuffer(raw, np.uint8)]
        out = ids.astype("<u4").tobytes()
        bounds = [0, *(4 * np.cumsum(width)[ends - 1]).tolist()]
        self.known.update((w, out[i:j]) for w, i, j in zip(words, bounds, bounds[1:]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text with begin and end ids, as little-endian unsigned 32-bit
        integers. An empty text has no others."""
        split = [
            self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts
        ]
        needed = set().union(*split)
        if len(self.known) + len(needed) > REMEMBERED:
            self.known = {w: self.known[w] for w in needed & self.known.keys()}
        if new := sorted(needed - self.known.keys()):
            self._learn(new)
        begin, end = self.ends
        get = self.known.__getitem__
        return [b"".join((begin, *map(get, words), end)) for words in split]

    def decode(self, packed: bytes) -> str:
        """The text of encoded ids. The space that encoding puts first is taken off again;
        bytes that are no text become replacement characters."""
        ids = np.frombuffer(packed, "<u4").tolist()
        text = b"".join(map(self.surface.__getitem__, ids))
        first = next((i for i in ids if i not in self.silent), None)
        return text[first in self.spaced :].decode(errors="replace")


@lru_cache(maxsize=2)
def _coder(pieces: Broadcast) -> PieceBpe:
    return PieceBpe(pieces.value)


def encode_pieces(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``token_ids`` (binary: little-endian unsigned 32-bit integers, as token
    files for training hold them, with begin and end ids) and ``decoded`` (text) of every
    document.

    ``model`` is the path of the model file, which the driver reads. A null text counts
    as empty and has the begin and end ids only. Repeated rows each give a row.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(Pieces(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _coder(pieces)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                ids = bpe.encode([t or "" for t in batch.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.string())],
                    names=["doc_id", "token_ids", "decoded"],
                )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {kind}, token_ids binary, decoded string")
