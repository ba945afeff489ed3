"""What conversations share: one row for each distinct beginning.

Conversations that begin with the same turns share a path in a trie, whose nodes are the
distinct beginnings. Distinct conversations are sorted and cut into shards. Each shard
writes its part of the trie as balanced parentheses, where a node is a pair around its
subtree. A tree of block minima over the excess of open parentheses finds where each pair
closes, ranks count what lies between, and running sums give what sharing saves. The
paths to a shard's first and last conversation may go on in its neighbours; these spines
are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelab.session import cut_lineage

#: Characters of a mark, which stands for a turn: a digest, then the length of the text.
DIGEST, DIGITS = 32, 10
WIDTH = DIGEST + DIGITS
#: Turns in a shard, about.
SHARD_TURNS = 200_000
#: The ids of conversations that are equal are first joined in blocks of 2 ** BLOCK ids.
BLOCK = 12
NO_ENDS = hashlib.sha256(b"").hexdigest()


def mark_turns(
    rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """``conv_id`` and ``turns`` of every conversation.

    ``turns`` is an array of marks by turn number, nulls first. A mark is a string that
    stands for a turn's role and text and ends in the text's length in UTF-8. Turns with
    one number are ordered by role, then mark. A null role or text counts as empty. Rows
    without a conversation id are left out.
    """
    said_by, said = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    mark = F.concat(
        F.md5(F.concat_ws(":", F.octet_length(said_by), said_by, said)),
        F.lpad(F.octet_length(said).cast("string"), DIGITS, "0"),
    )
    place = F.struct(F.col(turn).alias("turn"), said_by.alias("role"), mark.alias("mark"))
    return (
        rows.where(F.col(conv_id).isNotNull())
        .groupBy(F.col(conv_id).alias("conv_id"))
        .agg(F.transform(F.sort_array(F.collect_list(place)), lambda t: t.mark).alias("turns"))
    )


class Minima:
    """The minima of all blocks of 2**k values, for searches in ranges."""

    def __init__(self, values: np.ndarray) -> None:
        self.highest = np.iinfo(np.int64).max
        self.levels = [values.astype(np.int64)]
        while len(self.levels[-1]) > 1:
            below = self.levels[-1]
            if len(below) % 2:
                below = self.levels[-1] = np.append(below, self.highest)
            self.levels.append(below.reshape(-1, 2).min(1))

    def first_below(self, start: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The first place from ``start`` on with a value below ``bound``, which exists."""
        place, found = start.copy(), np.full(len(start), -1)
        open_ = np.arange(len(start))
        for height, minima in enumerate(self.levels):
            # a block is looked at when its left neighbour is behind, else the parent is
            right = open_[(place[open_] & 1 == 1) | (height == len(self.levels) - 1)]
            hit = minima[place[right]] < bound[right]
            found[right[hit]] = height
            place[right[~hit]] += 1
            open_ = open_[found[open_] < 0]
            place[open_] >>= 1
        for height in range(len(self.levels) - 1, 0, -1):
            down = np.flatnonzero(found >= height)
            place[down] *= 2
            place[down] += self.levels[height - 1][place[down]] >= bound[down]
        return place

    def smallest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The smallest value from ``start`` up to, not including, ``end``."""
        start, end = start.copy(), end.copy()
        best = np.full(len(start), self.highest)
        for minima in self.levels:
            at = np.flatnonzero((start < end) & (start & 1 == 1))
            best[at] = np.minimum(best[at], minima[start[at]])
            start[at] += 1
            at = np.flatnonzero((start < end) & (end & 1 == 1))
            end[at] -= 1
            best[at] = np.minimum(best[at], minima[end[at]])
            start >>= 1
            end >>= 1
        return best


def _shared_turns(marks: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How many first turns each conversation shares with the one before it; -1 for the
    first, which doesn't even share the root."""
    both = np.minimum(length[1:], length[:-1])
    pair = np.repeat(np.arange(len(both)), both)
    step = np.arange(len(pair)) - np.repeat(np.cumsum(both) - both, both)
    differs = marks[start[1:][pair] + step] != marks[start[:-1][pair] + step]
    np.minimum.at(both, pair[differs], step[differs])
    return np.concatenate(([-1], both))


def _spine_names(path: np.ndarray) -> list[str]:
    """A name for each beginning of a conversation, by which shards know it."""
    names = [""]
    for mark in path.tolist():
        names.append(hashlib.md5(names[-1].encode() + mark).hexdigest())
    return names


def shard_nodes(
    shard: int, paths: list[bytes], counts: list[int], firsts: list[int], ends: list[str]
) -> pa.RecordBatch:
    """The nodes of one shard's trie in preorder.

    ``paths`` are distinct conversations in order, as joined marks; ``counts``,
    ``firsts`` and ``ends`` say how many there are of each, their smallest id and the
    digest of their ids. Nodes on a spine have a ``name``, and what lies below their
    spine children isn't counted in them (but for ``n_convs`` and ``conv_id``).
    """
    length = np.array([len(p) // WIDTH for p in paths])
    marks = np.frombuffer(b"".join(paths), f"S{WIDTH}")
    start = np.cumsum(length) - length
    shared = _shared_turns(marks, start, length)
    opened = length - shared
    turned = np.zeros(2 * len(paths) + 1, np.int64)  # parentheses closed, opened, closed, ...
    turned[1::2] = opened
    turned[2:-1:2] = length[:-1] - shared[1:]
    turned[-1] = length[-1] + 1
    parens = np.repeat(np.arange(len(turned)) % 2, turned)
    excess = np.cumsum(2 * parens - 1)
    at = np.flatnonzero(parens)
    close = Minima(excess).first_below(at + 1, excess[at])
    node, end = np.arange(len(at)), np.cumsum(parens)[close]  # a subtree is node up to end

    def below(values: np.ndarray) -> np.ndarray:
        """Sums over subtrees."""
        sums = np.concatenate(([0], np.cumsum(values)))
        return sums[end] - sums[node]

    depth = excess[at] - 1
    last = np.cumsum(opened) - 1  # where each conversation ends
    members, first = np.zeros(len(at), np.int64), np.full(len(at), np.iinfo(np.int64).max)
    members[last], first[last] = counts, firsts
    n_convs, conv_id = below(members), Minima(first).smallest(node, end)
    size = np.zeros(len(at), np.int64)
    mark = (start[np.repeat(np.arange(len(paths)), opened)] + depth - 1)[1:]
    digits = marks.view(np.uint8).reshape(-1, WIDTH)[mark, DIGEST:].astype(np.int64) - ord("0")
    size[1:] = digits @ 10 ** np.arange(DIGITS - 1, -1, -1)
    n_leaves, saved = below(end - node == 1), below((n_convs - 1) * size)

    # a parent is the last node before that is one turn shorter
    by_depth = np.sort(depth * len(at) + node)
    above = by_depth[np.searchsorted(by_depth, (depth - 1) * len(at) + node) - 1]
    parent = np.where(depth > 0, above % len(at), 0)

    names: dict[int, str] = dict(enumerate(_spine_names(marks[: length[0]])))
    ending = by_depth[np.searchsorted(by_depth, np.arange(1, length[-1] + 2) * len(at)) - 1] % len(at)
    names |= zip(ending.tolist(), _spine_names(marks[start[-1] :]))
    spine = np.zeros(len(at), bool)
    spine[list(names)] = True
    inner = ~spine
    n_children = np.bincount(parent[inner], minlength=len(at))
    hangs = inner & spine[parent]
    for values in (n_leaves, saved):
        values[spine] = 0
        np.add.at(values, parent[hangs], values[hangs])

    digests = np.full(len(at), None, object)
    digests[last] = ends
    return pa.RecordBatch.from_pydict(
        {
            "shard": np.full(len(at), shard),
            "slot": node,
            "name": pa.array([names.get(i) for i in node.tolist()], pa.string()),
            "depth": depth,
            "size": size,
            "conv_id": conv_id,
            "parent_conv_id": pa.array(conv_id[parent], mask=spine | hangs),
            "parent_slot": pa.array(parent, mask=~hangs),
            "n_convs": n_convs,
            "n_children": n_children,
            "n_leaves": n_leaves,
            "saved_bytes": saved,
            "ends_sha256": pa.array(digests, pa.string()),
        }
    )


_NODE = (
    "shard long, slot long, name string, depth long, size long, conv_id long, parent_conv_id long,"
    " parent_slot long, n_convs long, n_children long, n_leaves long, saved_bytes long, ends_sha256 string"
)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tries of sorted conversations. Rows with equal conversations follow each other."""
    shard = TaskContext.get().partitionId() << 32
    paths: list[bytes] = []
    counts: list[int] = []
    firsts: list[int] = []
    ends: list[str] = []
    ids, turns = hashlib.sha256(), 0
    for batch in batches:
        for path, count, first, joined in zip(*(c.to_pylist() for c in batch.columns)):
            key = path.encode()
            if paths and key == paths[-1]:
                counts[-1] += count
                firsts[-1] = min(firsts[-1], first)
                ids.update(b"," + joined.encode())
                continue
            if paths:
                ends.append(ids.hexdigest())
            if turns > SHARD_TURNS:
                yield shard_nodes(shard, paths, counts, firsts, ends)
                shard, turns, paths, counts, firsts, ends = shard + 1, 0, [], [], [], []
            paths.append(key)
            counts.append(count)
            firsts.append(first)
            ids = hashlib.sha256(joined.encode())
            turns += 1 + len(key) // WIDTH
    if paths:
        yield shard_nodes(shard, paths, counts, firsts, [*ends, ids.hexdigest()])


_TOTALS = ("n_children", "n_leaves", "saved_bytes")
_SPINE = (
    "name string, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long,"
    " n_leaves long, saved_bytes long, ends_sha256 string"
)


def _close_spines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up merged spine nodes, which come in preorder. Only the path to the current node
    is held."""
    path: list[dict] = []
    done: list[dict] = []

    def close() -> None:
        node = path.pop()
        node["n_leaves"] += node["n_children"] == 0
        node["saved_bytes"] += (node["n_convs"] - 1) * node.pop("size")
        node["parent_conv_id"] = path[-1]["conv_id"] if path else None
        if path:
            path[-1]["n_children"] += 1
            path[-1]["n_leaves"] += node["n_leaves"]
            path[-1]["saved_bytes"] += node["saved_bytes"]
        done.append(node)

    kinds = {"name": pa.string(), "ends_sha256": pa.string()}
    names = [field.split()[0] for field in _SPINE.split(",")]
    schema = pa.schema([(n, kinds.get(n, pa.int64())) for n in names])
    for batch in batches:
        for node in batch.to_pylist():
            while len(path) > node["depth"]:
                close()
            path.append(node)
        yield pa.RecordBatch.from_pylist(done, schema)
        done = []
    while path:
        close()
    yield pa.RecordBatch.from_pylist(done, schema)


def shared_beginnings(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations, from the empty one on.

    ``conversations`` has ``conv_id`` (whole numbers, each once) and ``turns``, as
    :func:`mark_turns` returns them; conversations without turns count too. Returned:

    - ``conv_id``, the smallest id of those that begin so, and ``depth``, the number of
      turns: together they name a beginning;
    - ``parent_conv_id``, that of the beginning one turn shorter (null for the empty one);
    - ``n_convs``, how many conversations begin so;
    - ``n_children``, in how many ways they go on;
    - ``n_leaves``, how many longest beginnings follow, itself included;
    - ``saved_bytes``, what storing each text below and here only once saves;
    - ``ends_sha256``, the digest of the ids, rising and joined by commas, of conversations
      that are over here.

    An empty table has no beginnings.
    """
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    sorted_paths = (
        conversations.select(
            F.array_join(F.coalesce("turns", F.array().cast("array<string>")), "").alias("path"), "conv_id"
        )
        .groupBy("path", F.shiftright("conv_id", BLOCK).alias("block"))
        .agg(F.count("*").alias("n"), F.min("conv_id").alias("first"), F.array_join(ids, ",").alias("ids"))
        .repartitionByRange("path")
        .sortWithinPartitions("path", "block")
        .select("path", "n", "first", "ids")
    )
    nodes = cut_lineage(sorted_paths.mapInArrow(_build, _NODE))
    spines = nodes.where("name is not null")
    merged = (
        spines.groupBy("name", "depth", "size")
        .agg(
            F.min(F.struct("shard", "slot")).alias("place"),
            F.min("conv_id").alias("conv_id"),
            F.sum("n_convs").alias("n_convs"),
            *[F.sum(c).alias(c) for c in _TOTALS],
            F.max("ends_sha256").alias("ends_sha256"),
        )
        .repartition(1)  # a few nodes for each shard
        .sortWithinPartitions("place")
        .drop("place")
    )
    whole = cut_lineage(merged.mapInArrow(_close_spines, _SPINE))
    slots = spines.select("shard", F.col("slot").alias("parent_slot"), "name").join(
        whole.select("name", F.col("conv_id").alias("above")), "name"
    )
    hanging = nodes.where("parent_slot is not null").drop("name").join(slots, ["shard", "parent_slot"])
    columns: list[str | Column] = ["conv_id", "depth", "parent_conv_id", "n_convs", *_TOTALS]
    columns.append(F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
    return (
        nodes.where("parent_conv_id is not null")
        .select(*columns)
        .union(hanging.withColumn("parent_conv_id", F.col("above")).select(*columns))
        .union(whole.select(*columns))
    )
