"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A 64-bit fingerprint is cut into blocks. Two fingerprints that differ in at most d
bits agree on all but d blocks, so they share every bit of at least one choice of
``blocks - d`` blocks. Fingerprints are grouped by each such choice and compared
within their group only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.llm.components import connected_components
from quotelab.session import cut_lineage

SEED = 42
#: Fingerprints of one group that are compared in memory (8 bytes each).
LARGEST_GROUP = 1 << 18


def shingle_hashes(text: str, length: int) -> np.ndarray:
    """XXH64 of each ``length``-word shingle of a text with A-Z lower-cased.

    Words are separated by ASCII white space. A shorter text has one shingle, all
    its words; a text without words has none.
    """
    words = text.encode().lower().split()
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    if len(words) <= length:
        pieces = [joined] if words else []
    else:
        starts = np.concatenate(([0], ends[:-length])).tolist()
        pieces = [joined[i:j] for i, j in zip(starts, (ends[length - 1 :] - 1).tolist())]
    digest = xxhash.xxh64_intdigest
    return np.array([digest(p, SEED) for p in pieces], np.uint64)


def simhash(hashes: np.ndarray) -> int:
    """The bits set in over half the hashes, as a signed 64-bit integer; 0 for none."""
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.add.reduce(np.unpackbits(block, axis=1, bitorder="little"), 0, np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def add_fingerprint(docs: DataFrame, doc_id: str, text: str, length: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (long) of every document; a null text
    has the fingerprint 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(shingle_hashes(t or "", length)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(prints, pa.int64())],
                names=["doc_id", "text_hash", "fingerprint"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text, F.xxhash64(text).alias("text_hash")).mapInArrow(
        run, f"doc_id {kind}, text_hash long, fingerprint long"
    )


def block_masks(blocks: int, distance: int) -> list[int]:
    """One mask, as a signed integer, for each choice of all but ``distance`` blocks."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    bits = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = (sum(choice) for choice in combinations(bits, blocks - distance))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def link_group(prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that join the same fingerprints as all links of a group would.

    Every fingerprint is compared with those that nothing has reached yet, so a dense
    group costs little more than its size and gives fewer links than it has members.
    """
    rest = prints
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count((rest ^ one).view(np.uint64)) <= distance
            if near.any():
                hits = rest[near]
                yield from ((int(one), int(x)) for x in hits)
                reached.extend(hits)
                rest = rest[~near]


def _links(prints: DataFrame, blocks: int, distance: int) -> DataFrame:
    """``a``, ``b``: links within groups; for a group above ``LARGEST_GROUP``, its
    fingerprints as ``a`` with ``b`` null."""
    masks = F.array(*[F.lit(m).cast("long") for m in block_masks(blocks, distance)])
    keyed = (
        prints.select("fingerprint", F.posexplode(masks).alias("choice", "mask"))
        .select("choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared"), "fingerprint")
        .repartition("choice", "shared")
        .sortWithinPartitions("choice", "shared")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["a", "b"]
        key, held, size = None, [], 0  # the group that may go on in the next batch

        def finish() -> Iterator[tuple[int, int | None]]:
            if 1 < size <= LARGEST_GROUP:
                yield from link_group(np.concatenate(held), distance)

        for batch in batches:
            if not batch.num_rows:
                continue
            choice, shared, prints = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            new = np.flatnonzero((np.diff(choice) != 0) | (np.diff(shared) != 0)) + 1
            starts, ends = np.concatenate(([0], new)), np.concatenate((new, [len(prints)]))
            first = (int(choice[0]), int(shared[0]))
            last = (int(choice[-1]), int(shared[-1]))
            # groups of one row that lie within the batch have no links
            inner = (ends - starts > 1) | (starts == 0) | (ends == len(prints))
            links: list[tuple[int, int | None]] = []
            for i, j in zip(starts[inner].tolist(), ends[inner].tolist()):
                if i or first != key:
                    links.extend(finish())
                    key, held, size = (last if j == len(prints) else None), [], 0
                if size <= LARGEST_GROUP < size + j - i:
                    links.extend((int(x), None) for part in held for x in part)
                    held = []
                size += j - i
                if size > LARGEST_GROUP:
                    links.extend((int(x), None) for x in prints[i:j])
                else:
                    held.append(prints[i:j])
            if links:
                columns = [pa.array(x, pa.int64()) for x in zip(*links)]
                yield pa.RecordBatch.from_arrays(columns, names=names)
        if links := list(finish()):
            columns = [pa.array(x, pa.int64()) for x in zip(*links)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return keyed.mapInArrow(run, "a long, b long")


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links between distinct fingerprints that join all within ``distance`` bits.

    Groups share all but ``distance`` of ``distance + 3`` blocks. Groups too large for
    memory are grouped again by finer blocks, which leave at most 16 bits open, so
    that a group has no more than 65,536 members.
    """
    found = cut_lineage(_links(prints, distance + 3, distance))
    crowded = found.where("b is null").select(F.col("a").alias("fingerprint")).distinct()
    links = found.where("b is not null")
    if crowded.isEmpty():
        return links
    finer = next(n for n in range(distance + 3, 65) if -(-64 // n) * distance <= 16)
    return links.union(_links(crowded, finer, distance))


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    length: int = 4,
    distance: int = 4,
) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint`` (long), ``component_id`` and ``component``
    of every document.

    Documents are linked when their fingerprints over ``length``-word shingles differ
    in at most ``distance`` bits; ``component_id`` is the smallest id reachable by
    links, the document's own included. Documents without words (null, empty) share
    the fingerprint 0 and are linked like any other. Equal texts have one fingerprint,
    so large groups of copies add no comparisons. A null id never names a component
    unless all ids of the component are null. Components can share a null or repeated id;
    ``component``, their smallest fingerprint, tells them apart.
    """
    printed = cut_lineage(add_fingerprint(docs, doc_id, text, length))
    prints = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    nodes = connected_components(near_links(prints.select("fingerprint"), distance), "a", "b")
    grouped = prints.join(nodes, prints.fingerprint == nodes.node, "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component")
    )
    names = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    groups = grouped.join(names, "component").select("fingerprint", "component_id", "component")
    return printed.join(groups, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component_id", "component"
    )
