"""Removal of passages that occur more than once, found with FM-indexes.

A passage counts as repeated if a window of ``WINDOW`` words also starts elsewhere, in
any document. Equal windows share an anchor, the smallest hash of the ``GRAM``-word
runs in them. Neighbouring windows with one anchor travel together as a span, and only
spans whose anchor occurs again, or that hold a window twice, are looked at further.
They are dealt into shards by anchor. Each shard is indexed as a Burrows-Wheeler
transform in a wavelet matrix, and backward search tells how often each span's windows
occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.llm.words import FACTOR, byte_table, run_hashes, word_hashes

WINDOW = 35
GRAM = 12
#: Most windows in a span. Patterns then have up to WINDOW + SPAN - 1 = 58 words.
SPAN = 24
#: Suffixes are sorted by their first 2 ** ROUNDS words, which covers every pattern.
ROUNDS = 6
#: Spans of an anchor that occurs oftener are dealt out window by window.
CROWD = 256
#: An anchor with more spans than this has each of its windows dealt into several groups.
HOT = 4096
#: Words indexed at once, about.
SHARD_WORDS = 500_000
#: Texts handled at once.
ROWS = 200

SPACES = byte_table(b"\t\n\x0b\x0c\r ")


def find_spans(texts: list[str | None]) -> dict[str, np.ndarray]:
    """All windows of the texts as spans: the text's number, the first word, the number of
    windows, the anchor, a hash of the words and whether a window occurs twice in it."""
    hashes, bounds = word_hashes(texts, SPACES)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    if len(hashes) < WINDOW:
        names = ("text", "start", "size", "anchor", "content", "twice")
        return dict.fromkeys(names, np.zeros(0, np.int64))
    anchors = run_hashes(hashes, np.arange(len(hashes) - GRAM + 1), GRAM)
    width, reach = WINDOW - GRAM + 1, 1
    while reach < width:  # the smallest of ever longer stretches
        step = min(reach, width - reach)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        reach += step
    at = np.flatnonzero(owner[: len(anchors)] == owner[WINDOW - 1 :])
    anchors, text = anchors[at], owner[at]
    new = np.ones(len(at), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    new[(np.arange(len(at)) - np.repeat(first, np.diff(first, append=len(at)))) % SPAN == 0] = True
    first = np.flatnonzero(new)
    size = np.diff(first, append=len(at))
    # equal windows of one span have equal keys
    span = np.repeat(np.arange(len(first)), size)
    keys = run_hashes(hashes, at, WINDOW) + span.astype(np.uint64) * np.uint64(FACTOR)
    order = np.argsort(keys)
    twice = np.zeros(len(first), bool)
    twice[span[order[1:][keys[order[1:]] == keys[order[:-1]]]]] = True
    return {
        "text": text[first],
        "start": at[first] - bounds[text[first]],
        "size": size,
        "anchor": anchors[first].view(np.int64),
        "content": run_hashes(hashes, at[first], size + WINDOW - 1).view(np.int64),
        "twice": twice,
    }


class FmIndex:
    """Counts occurrences of patterns of up to 2 ** ROUNDS symbols in a sequence.

    ``symbols`` are integers above 0, with 0 at the end and where patterns can't cross;
    ``weights`` says how often each position counts.
    """

    def __init__(self, symbols: np.ndarray, weights: np.ndarray) -> None:
        size = len(symbols)
        order = np.argsort(symbols, kind="stable")
        rank = symbols.astype(np.int64)
        for step in (1 << r for r in range(ROUNDS)):
            following = np.zeros(size, np.int64)
            following[: max(0, size - step)] = rank[step:] + 1
            key = rank * (max(size, int(rank.max())) + 2) + following
            order = np.argsort(key, kind="stable")
            ordered = key[order]
            rank = np.empty(size, np.int64)
            rank[order] = np.cumsum(np.diff(ordered, prepend=ordered[0]) != 0)
            if rank[order[-1]] == size - 1:
                break
        self.weight = np.concatenate(([0], np.cumsum(weights[order])))
        row = symbols[order - 1].astype(np.int64)  # what stands before each suffix
        kinds = int(symbols.max()) + 1
        self.before = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=kinds))))
        self.levels = []
        for bit in reversed(range(max(1, (kinds - 1).bit_length()))):
            zero = (row >> bit) & 1 == 0
            bits = np.packbits(zero, bitorder="little")
            words = np.zeros(size // 64 + 1, np.uint64)
            words.view(np.uint8)[: len(bits)] = bits
            counts = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
            self.levels.append((bit, words, counts, int(counts[-1])))
            row = np.concatenate((row[zero], row[~zero]))
        self.first = self._descend(np.arange(kinds), np.zeros(kinds, np.int64))

    def _descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where the symbols before a place in the transform end up in the last level."""
        for bit, words, counts, zeros in self.levels:
            block = place >> 6
            below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
            ahead = counts[block] + np.bitwise_count(words[block] & below)
            place = np.where((symbol >> bit) & 1 == 0, ahead, zeros + place - ahead)
        return place

    def repeated(self, symbols: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether each pattern, a stretch of ``symbols``, has a total weight of two or more."""
        found = np.ones(len(start), bool)
        live = np.arange(len(start))
        low, high = np.zeros(len(start), np.int64), np.full(len(start), len(self.weight) - 1)
        for step in range(int(length.max(initial=0))):
            live = live[length[live] > step]
            symbol = symbols[start[live] + length[live] - 1 - step]
            both = self._descend(np.tile(symbol, 2), np.concatenate((low[live], high[live])))
            shift = self.before[symbol] - self.first[symbol]
            low[live], high[live] = both[: len(live)] + shift, both[len(live) :] + shift
            enough = self.weight[high[live]] - self.weight[low[live]] > 1
            found[live[~enough]] = False
            live = live[enough]
        return found


def repeated_windows(words: np.ndarray, sizes: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """For each span of one shard, a bit for each of its windows that occurs again.

    ``words`` holds the spans' words one after another, ``sizes`` the number of windows
    in each. A span that isn't repeated whole is halved until single windows remain.
    """
    lengths = sizes + WINDOW - 1
    # symbol 0 ends each span
    start = np.cumsum(lengths + 1) - lengths - 1
    symbols = np.zeros(int((lengths + 1).sum()), np.int64)
    inside = np.ones(len(symbols), bool)
    inside[start + lengths] = False
    symbols[inside] = np.unique(words, return_inverse=True)[1] + 1
    index = FmIndex(symbols, np.repeat(copies, lengths + 1))
    masks = np.zeros(len(sizes), np.int64)
    span, first, size = np.arange(len(sizes)), np.zeros(len(sizes), np.int64), sizes.astype(np.int64)
    while len(span):
        hit = index.repeated(symbols, start[span] + first, size + WINDOW - 1)
        np.bitwise_or.at(masks, span[hit], ((1 << size[hit]) - 1) << first[hit])
        rest = ~hit & (size > 1)
        span, first, size = span[rest], first[rest], size[rest]
        half = size // 2
        span = np.tile(span, 2)
        first, size = np.concatenate((first, first + half)), np.concatenate((half, size - half))
    return masks


def _list_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS):
            batch = whole.slice(at, ROWS)
            spans = find_spans(batch.column(1).to_pylist())
            keys = batch.column(0).to_numpy()[spans.pop("text")]
            yield pa.RecordBatch.from_pydict(
                {
                    "key": keys,
                    "start": spans["start"].astype(np.int32),
                    "size": spans["size"].astype(np.int32),
                    "anchor": spans["anchor"],
                    "content": spans["content"],
                    "twice": spans["twice"].astype(bool),
                }
            )


def _cut_out(batches: Iterator[pa.RecordBatch], hot: int = HOT) -> Iterator[pa.RecordBatch]:
    """The words of the spans that were asked for, as 32-bit hashes.

    Windows of an anchor with more than ``hot`` spans may all be equal. They are dealt into so
    many groups that each gets about ``hot``; ``later`` is the group for those that
    have no equal in the first one.
    """
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS):
            batch = whole.slice(at, ROWS)
            hashes, bounds = word_hashes(batch.column(1).to_pylist(), SPACES)
            asked = batch.column(2)
            spans = asked.flatten()
            field = {f.name: spans.field(i).to_numpy() for i, f in enumerate(spans.type)}
            text = np.repeat(np.arange(batch.num_rows), asked.value_lengths().to_numpy())
            # spans of crowded anchors are cut into their windows
            crowded = field["crowd"] > CROWD
            parts = np.where(crowded, field["size"], 1)
            span = np.repeat(np.arange(len(parts)), parts)
            offset = np.arange(len(span)) - np.repeat(np.cumsum(parts) - parts, parts)
            size = np.where(crowded, 1, field["size"])[span]
            start = bounds[text[span]] + field["start"][span] + offset
            length = size + WINDOW - 1
            ends = np.cumsum(length)
            place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)
            words = (hashes[place] >> np.uint64(32)).astype(np.uint32)
            single = run_hashes(hashes, start, length).view(np.int64)
            groups = np.where(crowded, field["crowd"] // hot + 1, 1)[span]
            # spans are spread by their content, as equal ones have become one row
            group = (field["content"][span] & 0x7FFFFFFF) % groups
            first = single + group * np.int64(FACTOR >> 2)
            borders = np.concatenate(([0], 4 * ends)).astype(np.int32)
            yield pa.RecordBatch.from_pydict(
                {
                    "shard": np.where(crowded[span], first, field["anchor"][span]),
                    "later": pa.array(single, mask=groups == 1),
                    "anchor": field["anchor"][span],
                    "content": field["content"][span],
                    "place": offset.astype(np.int32),
                    "copies": field["copies"][span],
                    "words": pa.Array.from_buffers(
                        pa.binary(), len(span), [None, pa.py_buffer(borders), pa.py_buffer(words)]
                    ),
                    "mask": pa.nulls(len(span), pa.int64()),
                }
            )


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index and search rows that come sorted by shard key, whole keys at a time.

    Rows get a ``mask`` of the windows that occur again. Those without any keep their words
    if there is a later group to search them in, else they are left out. Rows that come
    with a mask are passed on.
    """

    def finish(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        words = np.frombuffer(b"".join(rows.column("words").to_pylist()), np.uint32)
        sizes = pc.binary_length(rows.column("words")).to_numpy() // 4 - WINDOW + 1
        masks = repeated_windows(words, sizes, rows.column("copies").to_numpy())
        found = masks != 0
        later = pc.is_valid(rows.column("later")).to_numpy()
        again = later & ~found
        # one of each kind that was found tells the later group that there are more
        kinds = np.flatnonzero(later & found)
        again[kinds[np.unique(rows.column("shard").to_numpy()[kinds], return_index=True)[1]]] = True
        columns = {n: rows.column(n).combine_chunks() for n in ("anchor", "content", "place", "copies", "words")}
        nothing = pa.nulls(len(rows), pa.int64())
        yield pa.RecordBatch.from_pydict(
            {"shard": rows.column("later").combine_chunks(), "later": nothing}
            | columns
            | {"copies": np.where(found, 2, rows.column("copies").to_numpy()), "mask": nothing}
        ).filter(pa.array(again))
        places = rows.column("place").to_numpy().astype(np.int64)
        yield pa.RecordBatch.from_pydict(
            {"shard": columns["content"], "later": nothing}  # any group will do
            | columns
            | {"words": pa.nulls(len(rows), pa.binary()), "mask": masks << places}
        ).filter(pa.array(found))

    held: list[pa.RecordBatch] = []
    size = 0
    for whole in batches:
        open_ = pc.is_null(whole.column("mask"))
        if whole.num_rows:
            yield whole.filter(pc.invert(open_))
        batch = whole.filter(open_)
        for at in range(0, batch.num_rows, 4000):
            part = batch.slice(at, 4000)
            held.append(part)
            size += part.num_rows * 50
            if size < SHARD_WORDS:
                continue
            rows = pa.Table.from_batches(held)
            keys = rows.column("shard").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
            if cut:
                yield from finish(rows.slice(0, cut))
                held = rows.slice(cut).to_batches()
                size = (len(keys) - cut) * 50
    if held:
        yield from finish(pa.Table.from_batches(held))


_CUT = (
    "shard long, later long, anchor long, content long, place int, copies long, words binary, mask long"
)


def remove_repeated(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", hot: int = HOT
) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (text) of every document.

    Words are separated by ASCII white space and otherwise unchanged. Every word in a
    window that also starts elsewhere is removed, in all places; what is kept is
    joined by single spaces. Windows are judged on the texts as they come. A null or
    empty text has no words. Rows equal in id and text are copies of each other.
    """
    texts = docs.select(
        F.xxhash64(doc_id, text).alias("key"), F.col(text).alias("text"), F.col(doc_id).alias("doc_id")
    )
    spans = texts.select("key", "text").mapInArrow(
        _list_spans, "key long, start int, size int, anchor long, content long, twice boolean"
    )
    crowds = (
        spans.groupBy("anchor")
        .agg(F.count("*").alias("crowd"), F.bool_or("twice").alias("twice"))
        .where("crowd > 1 or twice")
        .drop("twice")
    )
    shared = spans.drop("twice").join(crowds, "anchor")
    # equal spans are searched once, from the text that is first by key
    asked = (
        shared.groupBy("anchor", "content")
        .agg(
            F.min(F.struct("key", "start", "size")).alias("at"),
            F.count("*").alias("copies"),
            F.max("crowd").alias("crowd"),
        )
        .groupBy("at.key")
        .agg(
            F.collect_list(
                F.struct("at.start", "at.size", "anchor", "content", "copies", "crowd")
            ).alias("asked")
        )
    )
    cut = texts.join(asked.hint("shuffle_hash"), "key").select("doc_id", "text", "asked")
    windows = cut.mapInArrow(partial(_cut_out, hot=hot), _CUT)
    for _ in range(2):  # what has no equal in its group is searched among the rest of its kind
        windows = windows.repartition("shard").sortWithinPartitions("shard").mapInArrow(_search, _CUT)
    repeated = (
        windows.groupBy("anchor", "content")
        .agg(F.bit_or("mask").alias("mask"))
    )
    removed = (
        shared.join(repeated, ["anchor", "content"])
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "mask")).alias("removed"))
    )
    kind = docs.schema[doc_id].dataType.simpleString()
    return (
        texts.join(removed.hint("shuffle_hash"), "key", "left")
        .select("doc_id", "text", "removed")
        .mapInArrow(_keep_rest, f"doc_id {kind}, n_words long, n_removed long, kept string")
    )


def _keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS):
            batch = whole.slice(at, ROWS)
            counts, gone, kept = [], [], []
            for text, removed in zip(batch.column(1).to_pylist(), batch.column(2)):
                words = (text or "").encode().split()
                keep = np.ones(len(words), bool)
                if removed.is_valid:
                    spans = removed.values
                    start, mask = (spans.field(i).to_numpy() for i in range(2))
                    hit = (mask[:, None] >> np.arange(SPAN)) & 1 == 1
                    first = (start[:, None] + np.arange(SPAN))[hit]
                    change = np.bincount(first, minlength=len(words) + 1)
                    change = change - np.bincount(first + WINDOW, minlength=len(words) + 1)
                    keep = np.cumsum(change)[:-1] == 0
                counts.append(len(words))
                gone.append(len(words) - int(keep.sum()))
                kept.append(b" ".join(compress(words, keep.tolist())).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )
