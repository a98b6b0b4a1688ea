"""Language identification by a bidirectional gated recurrent network over bytes.

A small network reads texts in segments of ``SEGMENT`` bytes, forwards and backwards, and
gives every byte a probability for each language; a document's probabilities are the mean
over all its bytes.  It is trained in NumPy by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwire.llm.storage import read_table
from snapwire.llm.words import slices, utf8

SEGMENT = 48
HIDDEN = 8
SAMPLE_PER_LANGUAGE = 1500
STEPS = 300
BATCH = 256
UNDETERMINED = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * np.tanh(np.float32(0.5) * x) + np.float32(0.5)


@dataclass
class Reader:
    """One direction of the network: input weights for each byte value, and weights of the state."""

    inputs: np.ndarray  # 3 * HIDDEN x 256: update gate, reset gate, candidate
    state: np.ndarray  # 3 * HIDDEN x HIDDEN

    def read(self, codes: np.ndarray, real: np.ndarray | None = None, trace: list | None = None) -> Iterator[np.ndarray]:
        """The state after each row of ``codes`` (positions x segments); where ``real`` is 0 the state stays empty."""
        k, h = self.state.shape[1], np.zeros((self.state.shape[1], codes.shape[1]), np.float32)
        for at, row in enumerate(codes):
            a, u = self.inputs.take(row, axis=1), self.state @ h
            gates = _sigmoid(a[:2 * k] + u[:2 * k])
            update, reset = gates[:k], gates[k:]
            new = np.tanh(a[2 * k:] + reset * u[2 * k:])
            if trace is not None:
                trace.append((h, update, reset, new, u[2 * k:]))
            h = new + update * (h - new)
            if real is not None:
                h *= real[at]
            yield h

    def gradients(self, codes: np.ndarray, trace: list, errors: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagation through time: the weights' gradients for the errors of the state at each position."""
        inner, d_state, dh = [], np.zeros_like(self.state), 0
        for (h, update, reset, new, u), error in zip(reversed(trace), reversed(errors)):
            dh = dh + error
            d_new = dh * (1 - update) * (1 - new * new)
            d_update = dh * (h - new) * update * (1 - update)
            d_reset = d_new * u * reset * (1 - reset)
            inner.append(np.concatenate([d_update, d_reset, d_new]))
            du = np.concatenate([d_update, d_reset, d_new * reset])
            d_state += du @ h.T
            dh = dh * update + self.state.T @ du
        flat, rows = codes[::-1].ravel(), np.concatenate(inner, axis=1)
        return np.stack([np.bincount(flat, row, 256) for row in rows]).astype(np.float32), d_state


class ByteLanguageModel:
    """The trained network and the languages that it knows."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.languages = languages
        self.ahead, self.back = (Reader(draw(3 * HIDDEN, 256), draw(3 * HIDDEN, HIDDEN)) for _ in range(2))
        self.out, self.bias = draw(len(languages), 2 * HIDDEN), np.zeros((len(languages), 1), np.float32)

    def _probabilities(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        score = self.out[:, :HIDDEN] @ ahead + self.out[:, HIDDEN:] @ back + self.bias
        score = np.exp(score - score.max(axis=0))
        return score / score.sum(axis=0)

    def train(self, segments: np.ndarray, labels: np.ndarray, seed: int = 11) -> None:
        """Fit to ``segments`` (rows of SEGMENT bytes) and their language numbers, with Adam."""
        rng, weights = np.random.default_rng(seed), [self.ahead.inputs, self.ahead.state, self.back.inputs, self.back.state,
                                                     self.out, self.bias]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, STEPS + 1):
            chosen = rng.integers(0, len(segments), BATCH)
            codes, truth = np.ascontiguousarray(segments[chosen].T), labels[chosen]
            traces: tuple[list, list] = ([], [])
            ahead = list(self.ahead.read(codes, trace=traces[0]))
            back = list(self.back.read(codes[::-1], trace=traces[1]))[::-1]
            grads = [np.zeros_like(w) for w in weights]
            errors: tuple[list, list] = ([], [])
            for f, b in zip(ahead, back):
                wrong = self._probabilities(f, b)
                wrong[truth, np.arange(BATCH)] -= 1
                wrong /= BATCH * SEGMENT
                grads[4] += np.concatenate([wrong @ f.T, wrong @ b.T], axis=1)
                grads[5] += wrong.sum(axis=1, keepdims=True)
                errors[0].append(self.out[:, :HIDDEN].T @ wrong)
                errors[1].append(self.out[:, HIDDEN:].T @ wrong)
            grads[0], grads[1] = self.ahead.gradients(codes, traces[0], errors[0])
            grads[2], grads[3] = self.back.gradients(codes[::-1], traces[1], errors[1][::-1])
            for w, g, m, v in zip(weights, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)

    def document_probabilities(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Mean probability of each language over all bytes of each text (texts x languages); empty texts get 0."""
        lengths = np.diff(at)
        counts = -(-lengths // SEGMENT)
        text = np.repeat(np.arange(len(lengths)), counts)
        begin = at[:-1][text] + (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * SEGMENT
        total = np.zeros((len(lengths), len(self.languages)))
        data = np.concatenate([data, np.zeros(SEGMENT, np.uint8)])
        for k in range(0, len(text), 2048):
            own, start = text[k:k + 2048], begin[k:k + 2048]
            where = start[None, :] + np.arange(SEGMENT)[:, None]
            real = (where < at[1:][own]).astype(np.float32)
            codes = data[where]
            back = list(self.back.read(codes[::-1], real[::-1]))[::-1]
            pooled = 0
            for f, b, counted in zip(self.ahead.read(codes), back, real):
                pooled = pooled + self._probabilities(f, b) * counted
            for lang in range(len(self.languages)):
                total[:, lang] += np.bincount(own, pooled[lang], len(lengths))
        return total / np.maximum(lengths, 1)[:, None]


def held_out(modulus: int, remainder: int) -> Column:
    """Whether a document is kept out of training: by the CRC-32 of its id as text; rows without an id are not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder, F.lit(False))


def train_language_model(labelled: DataFrame) -> ByteLanguageModel | None:
    """Train on ``labelled(doc_id, text, lang)``.

    The sample holds one segment, from a place chosen by hash, of about
    ``SAMPLE_PER_LANGUAGE`` texts of each language.  Without any labelled text there is no model.
    """
    known = labelled.where("lang is not null and octet_length(text) > 0")
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    spot = f"substring(encode(text, 'utf-8'), int(pmod(xxhash64(doc_id, 1), greatest(1, octet_length(text) - {SEGMENT}))) + 1, {SEGMENT})"
    share = F.lit(float(SAMPLE_PER_LANGUAGE)) / F.count("*")
    shares = known.groupBy("lang").agg(share.alias("share"))
    sample = (known.join(F.broadcast(shares), "lang").where("pmod(xxhash64(doc_id, text), 1000000) < share * 1000000")
              .select("lang", F.expr(spot).alias("bytes")).limit(2 * SAMPLE_PER_LANGUAGE * len(counts)).collect())
    if not sample:
        return None
    languages = sorted(counts)
    cut = [np.resize(np.frombuffer(bytes(row["bytes"]), np.uint8), SEGMENT) for row in sample]
    model = ByteLanguageModel(languages)
    model.train(np.stack(cut), np.array([languages.index(row["lang"]) for row in sample]))
    return model


def identify_languages(docs: DataFrame, model: ByteLanguageModel | None) -> DataFrame:
    """Every column of ``docs`` plus ``lang_pred`` and ``score``, its probability (columns of these names are replaced).

    Whole texts are read; only the text decides.  A text that is null or has no letter gets
    ``und`` and 0, and so do all texts when there is no model.
    """
    docs = docs.drop("lang_pred", "score").withColumn("lang_pred", F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)))
    schema = docs.drop("lang_pred").schema.add("lang_pred", "string").add("score", "double")

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sure = part.column("lang_pred").to_numpy(zero_copy_only=False).astype(bool)
                if model is None:
                    sure[:] = False
                share = model.document_probabilities(*utf8(part.column("text"))) if sure.any() else np.zeros((len(sure), 1))
                best = share.argmax(axis=1)
                names = [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, sure)]
                score = np.where(sure, share.max(axis=1), 0.0).clip(0, 1)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(names), pa.array(score)],
                                                 [*part.schema.names, "score"])

    return docs.mapInArrow(identify, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a network trained on two thirds of the documents."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out(3, 1))
    model = train_language_model(docs.where("not held_out").select("doc_id", "text", "lang"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")
