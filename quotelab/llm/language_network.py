"""The language of documents by a bidirectional recurrent network over bytes.

Two gated recurrent units, one per direction, read each text in stretches of bytes
and label every position; a document's probabilities are the means over all of its
positions. The network is trained here in numpy by backpropagation through time.
Gates use x / (1 + |x|) for their curves, which costs far less than exponentials.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotelab.llm.words import bounded_sample

#: Bytes read at a stretch.
STRETCH = 64
UNITS = 8
#: Documents of each language that the network learns from, about, and stretches of each.
SAMPLE = 400
STRETCHES = 6
EPOCHS = 8
BATCH = 256
UNKNOWN = "und"

#: What bytes stand for: A-Z count as a-z, 0 is padding.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _curve(x: np.ndarray) -> np.ndarray:
    return x / (1 + np.abs(x))


def stretches(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts as a matrix of ``STRETCH`` rows, and each column's text."""
    raw = [(t or "").encode() for t in texts]
    counts = np.array([-(-len(r) // STRETCH) for r in raw], np.int64)
    padded = b"".join(r.ljust(n * STRETCH, b"\0") for r, n in zip(raw, counts.tolist()))
    data = LOWER[np.frombuffer(padded, np.uint8)].reshape(-1, STRETCH)
    return np.ascontiguousarray(data.T), np.repeat(np.arange(len(texts)), counts)


@dataclass
class LanguageNetwork:
    """Parameters; those of both directions have a leading axis of two."""

    languages: list[str]
    inputs: np.ndarray  # direction x (update, reset, candidate) x byte
    recurrent: np.ndarray  # direction x (update, reset, candidate) x unit
    output: np.ndarray  # direction x language x unit
    offset: np.ndarray

    @classmethod
    def train(cls, data: np.ndarray, langs: list[str]) -> LanguageNetwork:
        """Learn from stretches (columns) and the language of each."""
        rng = np.random.default_rng(6)
        names = sorted(set(langs))
        truth = np.array([names.index(x) for x in langs], np.int64)
        scale = 1 / np.sqrt(UNITS)
        net = cls(
            names,
            rng.normal(0, 0.5, (2, 3 * UNITS, 256)).astype(np.float32),
            rng.normal(0, scale, (2, 3 * UNITS, UNITS)).astype(np.float32),
            rng.normal(0, scale, (2, len(names), UNITS)).astype(np.float32),
            np.zeros((len(names), 1), np.float32),
        )
        if len(names) < 2:
            return net
        parameters = [net.inputs, net.recurrent, net.output, net.offset]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        step = 0
        steps = EPOCHS * -(-len(truth) // BATCH)
        for _ in range(EPOCHS):
            order = rng.permutation(len(truth))
            for at in range(0, len(order), BATCH):
                chosen = order[at : at + BATCH]
                step += 1
                rate = 0.02 * (1 - step / (steps + 1))
                for p, g, (m, v) in zip(parameters, net._gradients(data[:, chosen], truth[chosen]), moments):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return net

    def _gradients(self, data: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross entropy over all positions."""
        length, size = data.shape
        runs = []
        logits = np.repeat(self.offset[None], length, 0).repeat(size, 2)
        for way in range(2):
            order = range(length) if way == 0 else range(length - 1, -1, -1)
            hidden, states = np.zeros((UNITS, size), np.float32), []
            for t in order:
                fed, back = self.inputs[way][:, data[t]], self.recurrent[way] @ hidden
                gates = 0.5 + 0.5 * _curve(fed[: 2 * UNITS] + back[: 2 * UNITS])
                update, reset = gates[:UNITS], gates[UNITS:]
                candidate = _curve(fed[2 * UNITS :] + reset * back[2 * UNITS :])
                states.append((t, hidden, update, reset, candidate, back[2 * UNITS :]))
                hidden = hidden + update * (candidate - hidden)
                logits[t] += self.output[way] @ hidden
            runs.append((states, hidden))

        chance = np.exp(logits - logits.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        chance[:, truth, np.arange(size)] -= 1
        error = chance * ((data > 0) / max(1, (data > 0).sum())).astype(np.float32)[:, None]

        by_input, by_recurrent = np.zeros_like(self.inputs), np.zeros_like(self.recurrent)
        by_output = np.zeros_like(self.output)
        for way, (states, hidden) in enumerate(runs):
            flow = np.zeros((UNITS, size), np.float32)
            fed = np.zeros((length, 3 * UNITS, size), np.float32)
            for t, before, update, reset, candidate, back in reversed(states):
                by_output[way] += error[t] @ hidden.T
                flow = flow + self.output[way].T @ error[t]
                to_candidate = flow * update * (1 - np.abs(candidate)) ** 2
                to_update = flow * (candidate - before) * 0.5 * (1 - np.abs(2 * update - 1)) ** 2
                to_reset = to_candidate * back * 0.5 * (1 - np.abs(2 * reset - 1)) ** 2
                fed[t] = np.concatenate([to_update, to_reset, to_candidate])
                through = np.concatenate([to_update, to_reset, to_candidate * reset])
                by_recurrent[way] += through @ before.T
                flow = flow * (1 - update) + self.recurrent[way].T @ through
                hidden = before
            flat = fed.transpose(0, 2, 1).reshape(-1, 3 * UNITS)
            order = np.argsort(data.ravel(), kind="stable")
            values, starts = np.unique(data.ravel()[order], return_index=True)
            by_input[way][:, values] = np.add.reduceat(flat[order], starts).T
        return [by_input, by_recurrent, by_output, error.sum((0, 2))[:, None]]

    def label(self, data: np.ndarray) -> np.ndarray:
        """Probabilities of each language at every position: position x language x column."""
        length, size = data.shape
        logits = np.repeat(self.offset[None], length, 0).repeat(size, 2)
        for way in range(2):
            inputs, recurrent, output = self.inputs[way], self.recurrent[way], self.output[way]
            hidden = np.zeros((UNITS, size), np.float32)
            for t in range(length) if way == 0 else range(length - 1, -1, -1):
                fed, back = inputs.take(data[t], 1), recurrent @ hidden
                gates = fed[: 2 * UNITS]
                gates += back[: 2 * UNITS]
                below = np.abs(gates)
                below += 1
                gates /= below
                gates += 1
                gates *= 0.5
                candidate = back[2 * UNITS :]
                candidate *= gates[UNITS:]
                candidate += fed[2 * UNITS :]
                below = np.abs(candidate)
                below += 1
                candidate /= below
                candidate -= hidden
                candidate *= gates[:UNITS]
                hidden += candidate
                logits[t] += output @ hidden
        logits -= logits.max(1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(1, keepdims=True)
        return logits

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language and its mean probability for each text; ``und`` and 0 for a text
        without any letter."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        data, owner = stretches(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for at in range(0, data.shape[1], 2048):
            block = np.ascontiguousarray(data[:, at : at + 2048])
            chance = self.label(block)
            chance *= (block > 0)[:, None]
            np.add.at(sums, owner[at : at + 2048], chance.sum(0).T)
        means = sums / np.maximum(1e-9, sums.sum(1, keepdims=True))
        lettered = np.array([t is not None and any(map(str.isalpha, t)) for t in texts], bool)
        found = [
            self.languages[i] if known else UNKNOWN for i, known in zip(means.argmax(1), lettered)
        ]
        return found, np.where(lettered, np.minimum(means.max(1), 1), 0.0)


def learn(docs: DataFrame) -> LanguageNetwork:
    """A network trained on a bounded sample of documents (text and lang) of each language.

    Rows without a text or language are left out; without any row, every prediction
    is ``und``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, owner = stretches(batch.column(0).to_pylist())
            # spread over each text
            first = np.searchsorted(owner, owner)
            count = np.bincount(owner, minlength=batch.num_rows)[owner]
            place = np.arange(len(owner)) - first
            kept = (place * STRETCHES // count) != ((place - 1) * STRETCHES // count)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).take(pa.array(owner[kept])), pa.array([c.tobytes() for c in data.T[kept]])],
                names=["lang", "bytes"],
            )

    rows = bounded_sample(docs.where("text is not null").select("text", "lang"), SAMPLE, "lang")
    found = rows.mapInArrow(run, "lang string, bytes binary").toArrow().to_pylist()
    found.sort(key=lambda r: (r["bytes"], r["lang"]))
    data = np.frombuffer(b"".join(r["bytes"] for r in found), np.uint8).reshape(-1, STRETCH).T
    return LanguageNetwork.train(data, [r["lang"] for r in found])


def identify_languages(
    docs: DataFrame, network: LanguageNetwork, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document, from its whole text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(network)  # of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                found, scores = shared.value.predict(batch.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                    names=["doc_id", "lang_pred", "score"],
                )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        run, f"doc_id {kind}, lang_pred string, score double"
    )
