"""Toxic documents by a convolutional network over words, trained on every labelled one.

Words and their first few letters, which inflected words share, are hashed into an
embedding table; filters of several widths pass over the
whole text, and each filter's largest response goes into a logistic output. The
score is calibrated by language, which is told from the text itself.

Tasks train copies of the network on their own documents, and the copies' average is what
the next epoch starts from.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from copy import deepcopy
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.llm.words import byte_table, word_hashes

BUCKETS = 1 << 17
#: Bytes of the word beginnings that have embeddings of their own.
PREFIXES = (4, 5, 6, 7)
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 6
#: Documents of a training step.
STEP = 64
EPOCHS = 3
#: Few documents are passed over more often in each epoch, up to so many steps in all.
LEAST_STEPS = 150
#: Each copy of the network learns from so many documents at least, if there are.
COPY_DOCUMENTS = 6400
#: Documents of the rarer class repeat until there is one for so many of the other, so that
#: every copy of the network meets both.
MOST_ODDS = 4
#: A word needs to occur in this share of the documents, with both classes counting the
#: same, and in three, for an embedding; others count as unknown.
LEAST_SHARE = 0.01
#: Words whose filter responses are held at once in training, unless one text has more.
HELD_WORDS = 100_000
#: Steps between 0 and 1 in which uncalibrated scores are counted.
LEVELS = 10_000
#: Averages are summed as whole multiples of 1 / UNIT, so that their order doesn't matter.
UNIT = 1 << 30
#: A score from here on means toxic.
THRESHOLD = 0.3
#: A language needs so many toxic documents for a threshold of its own.
LEAST_TOXIC = 30

#: Letters, in lower case, make words; bytes of other scripts count as letters.
LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()), lower=True)
#: Stands before and after each text, so that every text fills the widest filter.
EDGE = max(WIDTHS) - 1


def word_buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of each word and its beginnings (row 0 for none and for the padding
    around each text), and where each text begins."""
    hashes, bounds = word_hashes(texts, LETTERS, PREFIXES)
    buckets = (hashes % np.uint64(BUCKETS - 1)).astype(np.int32) + (hashes > 0)
    padded = np.zeros((len(buckets) + EDGE * (len(texts) + 1), 1 + len(PREFIXES)), np.int32)
    padded[np.arange(len(buckets)) + EDGE * np.repeat(np.arange(1, len(texts) + 1), np.diff(bounds))] = buckets
    return padded, bounds + EDGE * np.arange(len(texts) + 1)


@dataclass
class ToxicityNetwork:
    """Parameters of a trained network."""

    embeddings: np.ndarray  # bucket x dimension
    filters: list[np.ndarray]  # for each width: word of the window x dimension x filter
    biases: np.ndarray
    output: np.ndarray
    offset: float
    languages: np.ndarray  # bucket x language: log frequencies
    thresholds: np.ndarray  # by language

    @classmethod
    def untrained(cls, languages: int) -> ToxicityNetwork:
        """One that gives every text a score near 0."""
        size = FILTERS * len(WIDTHS)
        return cls(
            np.zeros((BUCKETS, DIMENSIONS), np.float32),
            [np.zeros((w, DIMENSIONS, FILTERS), np.float32) for w in WIDTHS],
            np.zeros(size),
            np.zeros(size),
            -20.0,
            np.zeros((BUCKETS, max(1, languages)), np.float32),
            np.full(max(1, languages), 0.5),
        )

    def start(self, counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Set parameters to train from, and return the buckets that have embeddings.

        ``counts`` is how many clean and toxic documents have each bucket, of ``totals``.
        """
        rng = np.random.default_rng(1)
        seen = counts.sum(0)
        often = (counts / totals[:, None]).mean(0) >= LEAST_SHARE
        known = np.flatnonzero(often & (seen >= 3) & (np.arange(BUCKETS) > 0))
        # embeddings start from how much oftener a word occurs in toxic texts
        odds = np.log((counts[1] + 1) / totals[1]) - np.log((counts[0] + 1) / totals[0])
        self.embeddings[known] = rng.normal(0, 0.05, (len(known), DIMENSIONS))
        self.embeddings[known, 0] = (np.clip(odds, 0, 4) * (seen / (seen + 20)))[known]
        self.filters = [rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        for f in self.filters:
            f[:, 0, 0] = 1
        self.output[:], self.offset = 0.3, -1.0
        return known

    def parameters(self) -> np.ndarray:
        """All that training changes, in one row."""
        parts = [self.embeddings, *self.filters, self.biases, self.output, [self.offset]]
        return np.concatenate([np.ravel(p) for p in parts]).astype(np.float64)

    def set_parameters(self, values: np.ndarray) -> None:
        parts = [self.embeddings, *self.filters, self.biases, self.output]
        for part in parts:
            part[:] = values[: part.size].reshape(part.shape)
            values = values[part.size :]
        self.offset = float(values[0])

    def steps(self) -> Callable[[list[np.ndarray], np.ndarray, np.ndarray], None]:
        """A function that takes one training step, given texts as rows of embeddings, their
        classes and their weights."""
        parameters = [self.embeddings, *self.filters, self.biases, self.output, np.array([self.offset])]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        rates = [0.003, *[0.01] * len(self.filters), 0.01, 0.03, 0.03]
        taken = 0

        def step(texts: list[np.ndarray], toxic: np.ndarray, weights: np.ndarray) -> None:
            nonlocal taken
            taken += 1
            gradients = self._gradients(texts, toxic, weights)
            for p, g, (m, v), rate in zip(parameters, gradients, moments, rates):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**taken)) / (np.sqrt(v / (1 - 0.99**taken)) + 1e-6)
            self.offset = float(parameters[-1][0])

        return step

    def _gradients(self, texts: list[np.ndarray], toxic: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        edge = np.zeros((EDGE, 1 + len(PREFIXES)), np.int32)
        best = np.zeros((len(texts), len(self.biases)))
        place = np.zeros(best.shape, np.int64)
        words = np.concatenate([edge, *(x for t in texts for x in (t, edge))])
        starts = np.cumsum([0] + [len(t) + EDGE for t in texts])
        joined = np.concatenate([f[j] for f in self.filters for j in range(len(f))], 1)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(starts, starts[first] + HELD_WORDS, "right")) - 1)
            begin, end = starts[first], starts[last] + EDGE
            responses = sum(self.embeddings[column] for column in words[begin:end].T) @ joined
            column = 0
            for k, width in enumerate(WIDTHS):
                size = len(responses) - width + 1
                response = 0
                for j in range(width):
                    response = response + responses[j : size + j, column : column + FILTERS]
                    column += FILTERS
                block = slice(k * FILTERS, (k + 1) * FILTERS)
                for i in range(first, last):
                    part = response[starts[i] - begin : starts[i + 1] - begin + EDGE - width + 1]
                    at = part.argmax(0)
                    place[i, block], best[i, block] = at + starts[i], part[at, np.arange(FILTERS)]
            first = last
        best += self.biases
        active = np.maximum(best, 0)
        chance = 1 / (1 + np.exp(-(active @ self.output + self.offset)))
        error = weights * (chance - toxic) / len(texts)
        back = error[:, None] * self.output * (best > 0)
        by_filter, changed, changes = [], [], []
        for k, (width, filters) in enumerate(zip(WIDTHS, self.filters)):
            block = slice(k * FILTERS, (k + 1) * FILTERS)
            gradient = np.zeros_like(filters)
            for j in range(width):
                chosen = words[place[:, block] + j]
                gradient[j] = np.einsum("nfd,nf->df", self.embeddings[chosen].sum(2), back[:, block])
                part = back[:, block, None, None] * filters[j].T[:, None]
                changed.append((chosen[..., None] * DIMENSIONS + np.arange(DIMENSIONS)).ravel())
                changes.append(np.broadcast_to(part, (*chosen.shape, DIMENSIONS)).ravel())
            by_filter.append(gradient + 1e-4 * filters)
        by_word = np.bincount(np.concatenate(changed), np.concatenate(changes), self.embeddings.size)
        by_word = by_word.reshape(self.embeddings.shape).astype(np.float32)
        by_word[0] = 0
        return [by_word, *by_filter, back.sum(0), active.T @ error, np.array([error.sum()])]

    def calibrate(self, counts: np.ndarray) -> None:
        """Set each language's threshold where the F1 measure is highest.

        ``counts`` has the documents by language, level of the uncalibrated score and class.
        """

        def best(levels: np.ndarray) -> float:
            used = np.flatnonzero(levels.sum(1))[::-1]
            false, hits = np.cumsum(levels[used], 0).T
            at = int(np.argmax(2 * hits / (hits + false + hits[-1])))
            below = used[at + 1] if at + 1 < len(used) else 0
            return float(np.clip((used[at] + below) / 2 / LEVELS, 0.02, 0.98))

        if counts[:, :, 1].any():
            self.thresholds[:] = best(counts.sum(0))
        for i, own in enumerate(counts):
            if own[:, 1].sum() >= LEAST_TOXIC:
                self.thresholds[i] = best(own)

    @cached_property
    def responses(self) -> np.ndarray:
        """Each word's part in every filter's response, as float32."""
        columns = [self.embeddings @ f[j] for f in self.filters for j in range(len(f))]
        return np.concatenate(columns, 1).astype(np.float32)

    def _raw(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Uncalibrated scores, and the languages' numbers."""
        starts, pooled, column = bounds[:-1], [], 0
        responses = self.responses[words[:, 0]]
        for beginnings in words.T[1:]:
            responses += self.responses[beginnings]
        for width in WIDTHS:
            size = len(words) - width + 1
            response = 0
            for j in range(width):
                response = response + responses[j : size + j, column : column + FILTERS]
                column += FILTERS
            pooled.append(np.maximum.reduceat(response, starts))
        active = np.maximum(np.concatenate(pooled, 1) + self.biases, 0)
        spoken = np.add.reduceat(self.languages[words[:, 0]], starts).argmax(1)
        return 1 / (1 + np.exp(-(active @ self.output + self.offset))), spoken

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Scores from 0 to 1, toxic from ``THRESHOLD`` on."""
        raw, spoken = self._raw(*word_buckets(texts))
        limit = self.thresholds[spoken]
        above = THRESHOLD + (1 - THRESHOLD) * (raw - limit) / (1 - limit)
        return np.where(raw < limit, THRESHOLD * raw / limit, above)


def _pack_labelled(docs: DataFrame, rated: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and the compressed text of all documents with labels, and of a few
    others, so that a join with the labels moves little text."""
    bits = 1 << max(15, (16 * rated.count()).bit_length())
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(bits)) + 1
    marks = (
        rated.groupBy(F.bitmap_bucket_number(place).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        .collect()
    )
    table = np.zeros((bits >> 15, 1 << 12), np.uint8)
    for part, own in marks:
        table[part - 1] = np.frombuffer(own, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(table.ravel())  # 2 to 4 bytes a label

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(3).to_numpy() - 1
            batch = batch.filter(pa.array(shared.value[at >> 3] >> (at & 7) & 1 == 1))
            packed = [zlib.compress((t.as_py() or "").encode(), 1) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(packed, pa.binary())],
                names=["doc_id", "lang", "packed"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.where("doc_id is not null").select("doc_id", "lang", "text", place.alias("place"))
    return rows.mapInArrow(run, f"doc_id {kind}, lang string, packed binary")


def _unpack(packed: pa.Array) -> list[str]:
    return [zlib.decompress(p).decode() for p in packed.to_pylist()]


def _texts(batch: pa.RecordBatch, order: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """The rows of a batch in an order, a step's at a time: their places, and the embedding
    rows of each one's words."""
    for at in range(0, len(order), STEP):
        rows = order[at : at + STEP]
        words, bounds = word_buckets(_unpack(batch.column("packed").take(pa.array(rows))))
        yield rows, [words[a + EDGE : b] for a, b in zip(bounds, bounds[1:])]


def _count_words(rows: DataFrame) -> pa.Table:
    """For each class, how many documents have each bucket, and for each language, how many
    of its words are in each bucket. The other one of ``toxic`` and ``lang`` is null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[int | None, str | None], np.ndarray] = {}
        present = np.zeros(BUCKETS, bool)
        for batch in batches:
            toxic, langs = batch.column("toxic").to_pylist(), batch.column("lang").to_pylist()
            for places, texts in _texts(batch, np.arange(batch.num_rows)):
                for i, text in zip(places, texts):
                    own = counts.setdefault((toxic[i], None), np.zeros(BUCKETS, np.int64))
                    present[text] = True
                    own[np.flatnonzero(present)] += 1
                    present[text] = False
                    if langs[i] is not None:
                        own = counts.setdefault((None, langs[i]), np.zeros(BUCKETS, np.int64))
                        np.add.at(own, text[:, 0], 1)
        for (label, lang), own in counts.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([label] * len(used), pa.int32()),
                    pa.array([lang] * len(used), pa.string()),
                    pa.array(used, pa.int32()),
                    pa.array(own[used]),
                ],
                names=["toxic", "lang", "bucket", "n"],
            )

    counted = rows.select("toxic", "lang", "packed").mapInArrow(run, "toxic int, lang string, bucket int, n long")
    return counted.groupBy("toxic", "lang", "bucket").agg(F.sum("n").alias("n")).toArrow()


def _train_epoch(
    rows: DataFrame, network: ToxicityNetwork, known: np.ndarray, weights: np.ndarray, passes: int, epoch: int
) -> None:
    """Train a copy of the network on each partition, and set it to their average."""
    # a small table holds the embeddings of known words only; its row 0 is for unknown ones
    number = np.zeros(BUCKETS, np.int32)
    number[known] = np.arange(1, len(known) + 1)
    small = replace(
        network,
        embeddings=network.embeddings[np.concatenate(([0], known))],
        languages=np.zeros(0),
        thresholds=np.zeros(0),
    )
    shared = rows.sparkSession.sparkContext.broadcast((small, number))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, number = shared.value
        own = deepcopy(start)
        step, rng, size = own.steps(), np.random.default_rng(epoch), 0
        held = list(batches) if passes > 1 else batches  # only few documents are held
        for _ in range(passes):
            for batch in held:
                toxic = batch.column("toxic").to_numpy()
                for places, texts in _texts(batch, rng.permutation(batch.num_rows)):
                    step([number[t] for t in texts], toxic[places], weights[toxic[places]])
                    size += len(places)
        total = np.rint(own.parameters() * size * UNIT).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([np.append(total, size).tobytes()])], names=["total"])

    copies = rows.select("toxic", "packed").mapInArrow(run, "total binary").rdd
    total = copies.map(lambda r: np.frombuffer(r[0], np.int64)).treeReduce(np.add)
    shared.unpersist()
    if total[-1]:
        small.set_parameters(total[:-1] / UNIT / total[-1])
        network.embeddings[known] = small.embeddings[1:]
        network.offset = small.offset  # the other parameters are the same arrays


def _count_scores(rows: DataFrame, network: ToxicityNetwork) -> np.ndarray:
    """Documents by language, level of the uncalibrated score, and class."""
    shared = rows.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                raw, spoken = shared.value._raw(*word_buckets(_unpack(batch.column(1))))
                levels = np.rint(raw * LEVELS).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(spoken.astype(np.int32)), pa.array(levels)],
                    names=["toxic", "language", "level"],
                )

    scored = rows.select("toxic", "packed").mapInArrow(run, "toxic int, language int, level int")
    found = scored.groupBy("language", "level", "toxic").count().toArrow()
    counts = np.zeros((len(network.thresholds), LEVELS + 1, 2), np.int64)
    counts[tuple(found.column(c).to_numpy() for c in ("language", "level", "toxic"))] = found.column("count").to_numpy()
    return counts


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityNetwork:
    """A network trained on the whole texts of all labelled documents.

    ``docs`` has doc_id, text and lang, ``labels`` has doc_id and toxic (0 or 1; other
    values and nulls are left out). Words are counted in all of them; four fifths of them
    train the network, and the others, which it hasn't met, set its thresholds. Without any
    labelled document every score is near 0.
    """
    rated = (
        labels.where("toxic in (0, 1) and doc_id is not null")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .distinct()
    )
    totals = np.zeros(2, np.int64)
    for toxic, count in docs.select("doc_id").join(rated, "doc_id").groupBy("toxic").count().collect():
        totals[toxic] = count
    if not totals.all():  # one class only: nothing to tell apart
        network = ToxicityNetwork.untrained(0)
        network.offset = 20.0 if totals[1] else -20.0
        return network

    repeats = np.maximum(1, totals[::-1] // (MOST_ODDS * totals))
    size = int((totals * repeats).sum()) * 4 // 5
    copies = max(1, size // COPY_DOCUMENTS)
    passes = max(1, LEAST_STEPS * STEP * copies // (EPOCHS * max(1, size)))
    times = F.when(F.col("toxic") == 1, int(repeats[1])).otherwise(int(repeats[0]))
    rows = (
        _pack_labelled(docs, rated)
        .join(rated.hint("merge"), "doc_id")
        .withColumn("held", F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0)
        .withColumn("time", F.explode(F.sequence(F.lit(1), times)))
        .where("time = 1 or not held")
        .withColumn("place", F.xxhash64("doc_id", "toxic", "time"))
        # which copy learns from a document, and when, doesn't depend on how tasks are dealt out
        .repartition(copies, "place")
        .sortWithinPartitions("place", "packed")
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        counted = _count_words(rows.where("time = 1"))
        names = sorted(set(counted.column("lang").to_pylist()) - {None})
        network = ToxicityNetwork.untrained(len(names))
        toxic, lang, bucket, n = (counted.column(c) for c in ("toxic", "lang", "bucket", "n"))
        counts, frequent = np.zeros((2, BUCKETS)), np.full(network.languages.shape, 0.5)
        for table, keys, values in ((counts, toxic, [0, 1]), (frequent.T, lang, names)):
            for i, value in enumerate(values):
                own = pc.fill_null(pc.equal(keys, value), False)
                table[i, bucket.filter(own).to_numpy()] += n.filter(own).to_numpy()
        network.languages = np.log(frequent / frequent.sum(0)).astype(np.float32)
        known = network.start(counts, totals)
        weights = totals.sum() / (2 * totals * repeats)  # both classes weigh the same
        for epoch in range(EPOCHS):
            _train_epoch(rows.where("not held"), network, known, weights, passes, epoch)
        network.calibrate(_count_scores(rows.where("held"), network))
    finally:
        rows.unpersist()
    network.__dict__.pop("responses", None)  # made anew where texts are scored
    return network


def score_documents(
    docs: DataFrame, network: ToxicityNetwork, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id`` and ``score`` of every document, from its whole text alone.

    A null or empty text gets the score of a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)  # of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                scores = shared.value.score(batch.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"]
                )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {kind}, score double")


def keep_clean(docs: DataFrame, network: ToxicityNetwork, text: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose text scores below ``THRESHOLD``."""
    shared = docs.sparkSession.sparkContext.broadcast(network)  # of fixed size
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                scores = shared.value.score(batch.column(place).to_pylist())
                yield batch.filter(pa.array(scores < THRESHOLD))

    return docs.mapInArrow(run, docs.schema)
