"""Byte-pair encoding and decoding with a word-level vocabulary file.

The vocabulary is a ``tokenizers`` JSON file with lower-casing, word ends and no
white space. Text is cut at white space, then into letter runs, digits and symbol
runs, and then at *forced boundaries*: two neighbouring bytes that stand next to
each other in no vocabulary token can never be merged, so a cut between them is
certain. The fragments are encoded independently and concatenated.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: The vocabulary's split pattern; white space is the Unicode property of that name.
#: A line feed, which no word holds, separates words that are cut together.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+|\n"
)
WHITE_SPACE = regex.compile(r"\p{White_Space}+")
#: Words that each worker remembers before it starts afresh.
REMEMBERED = 500_000


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    printable Latin-1 stands for itself, other bytes take characters from 256 up."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    symbols, spare = [], 256
    for byte in range(256):
        symbols.append(chr(byte if byte in printable else spare))
        spare += byte not in printable
    return symbols


class WordBpe:
    """An encoder and decoder for one vocabulary, given as the JSON file's text.

    New words are encoded many at once: their bytes stand in one array, forced
    boundaries cut it into fragments, and each pass merges the first-ranked pair of
    every fragment. Words seen before are looked up.
    """

    def __init__(self, specification: str) -> None:
        spec = json.loads(specification)
        model = spec["model"]
        ids: dict[str, int] = model["vocab"]
        end: str = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (ids | self.special).items()}
        marks = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.marks = regex.compile(f"({'|'.join(marks)})") if marks else None

        # symbol codes: a byte inside a piece is 0 to 255, a last byte 256 more
        symbols = _byte_symbols()
        symbols += [s + end for s in symbols]
        self.first_ids = np.array([ids[s] for s in symbols], np.int64)
        code = {s: i for i, s in enumerate(symbols)}
        self.neighbours = np.zeros((512, 512), bool)
        for token in ids:
            body = token.removesuffix(end) or token
            if len(body) > 1:
                codes = [code[c] for c in body]
                codes[-1] += 256 * (body != token)
                self.neighbours[codes[:-1], codes[1:]] = True

        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.never = len(pairs)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.words: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), self.never - 1)
        return np.where(self.keys[at] == key, self.order[at], self.never)

    def _merge(self, tokens: np.ndarray, fragment: np.ndarray) -> np.ndarray:
        """The tokens left after all merges at the places where they start, elsewhere -1.

        A merge makes only pairs of later rank, so all places in a fragment where its
        first-ranked pair stands are merged in one pass.
        """
        final = np.full(len(tokens), -1, np.int64)
        place = np.arange(len(tokens))
        rank = np.full(len(tokens), self.never)
        inner = np.flatnonzero(fragment[1:] == fragment[:-1])
        rank[inner] = self._ranks(tokens[inner], tokens[inner + 1])
        while len(tokens):
            starts = np.flatnonzero(np.diff(fragment, prepend=-1))
            sizes = np.diff(starts, append=len(tokens))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            done = best == self.never
            final[place[done]] = tokens[done]
            hit = (rank == best) & ~done
            if (hit[1:] & hit[:-1]).any():  # one symbol repeated: every other pair merges
                at = np.flatnonzero(hit)
                run = np.repeat(
                    *(lambda s: (s, np.diff(s, append=len(at))))(
                        np.flatnonzero(np.diff(at, prepend=-2) != 1)
                    )
                )
                hit[at[(np.arange(len(at)) - run) % 2 == 1]] = False
            tokens[hit] = self.merged[rank[hit]]
            keep = ~done
            keep[1:] &= ~hit[:-1]
            changed = hit.copy()
            changed[:-1] |= hit[1:]
            # the pair before a merged one may start at a symbol that went into another
            changed[:-2] |= hit[2:]
            tokens, fragment, place, rank = (x[keep] for x in (tokens, fragment, place, rank))
            at = np.flatnonzero(changed[keep])
            rank[at] = self.never
            at = at[at < len(tokens) - 1]
            at = at[fragment[at] == fragment[at + 1]]
            rank[at] = self._ranks(tokens[at], tokens[at + 1])
        return final

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of words without special tokens, each as the bytes of an int32 array."""
        text = "\n".join(words)
        if not text.isascii():
            # lower() alone would turn a last capital sigma into its final form
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        pieces = PIECES.findall(text.lower() + "\n")
        whole = "".join(pieces)
        lengths = map(len, pieces) if whole.isascii() else (len(p.encode()) for p in pieces)
        ends = np.cumsum(np.fromiter(lengths, np.int64, len(pieces)))
        codes = np.frombuffer(whole.encode(), np.uint8).astype(np.int64)
        breaks = np.flatnonzero(codes == 10)  # each ends a word
        codes[ends - 1] += 256
        cut = ~self.neighbours[codes[:-1], codes[1:]]
        cut[ends[:-1] - 1] = True
        final = self._merge(self.first_ids[codes], np.concatenate(([0], np.cumsum(cut))))
        final[breaks] = -1
        bounds = [0, *(4 * np.cumsum(final >= 0)[breaks]).tolist()]
        out = final[final >= 0].astype(np.int32).tobytes()
        return [out[i:j] for i, j in zip(bounds, bounds[1:])]

    def _learn(self, words: list[str]) -> None:
        """Encode words and remember them."""
        if self.marks and self.marks.search("\n".join(words)):
            for word in filter(self.marks.search, words):
                self.words[word] = b"".join(
                    np.int32(self.special[part]).tobytes()
                    if part in self.special
                    else self._encode_words([part])[0]
                    for part in self.marks.split(word)
                )
            words = [w for w in words if w not in self.words]
        self.words.update(zip(words, self._encode_words(words)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text; none for an empty one."""
        split = [
            WHITE_SPACE.split(t) if any(c in t for c in "\x1c\x1d\x1e\x1f") else t.split()
            for t in texts
        ]
        needed = set().union(*split)
        if len(self.words) + len(needed) > REMEMBERED:
            self.words = {w: self.words[w] for w in needed & self.words.keys()}
        self._learn(list(needed - self.words.keys()))
        known = self.words.__getitem__
        return [np.frombuffer(b"".join(map(known, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens joined by spaces, as a vocabulary without a decoder gives them."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _bpe(specification: str) -> WordBpe:
    return WordBpe(specification)


def encode_and_decode(
    docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id``, ``token_ids`` (array of int) and ``decoded`` (text) of every document.

    ``vocabulary`` is the path of the JSON file; the driver reads it and sends it to
    the tasks. A null text counts as empty and gives no ids and an empty text.
    Repeated rows each give a row.
    """
    with open(vocabulary, encoding="utf-8") as file:
        specification = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(specification.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                ids = bpe.encode([t or "" for t in batch.column(1).to_pylist()])
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), lists, pa.array(map(bpe.decode, ids), pa.string())],
                    names=["doc_id", "token_ids", "decoded"],
                )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        run, f"doc_id {kind}, token_ids array<int>, decoded string"
    )
