"""A hashed maximum-entropy language model with a class-factored softmax.

A word's probability is that of its class after the two words before it, times its share of
the class.  Words are hashed into ``CLASSES`` classes by their endings.  The class softmax has
n-gram features (the class before, and the hashed pair before) and a skip feature (the class
two words before); it is trained by gradient updates that Spark sums over all contexts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapwire.llm.language_id import held_out
from snapwire.llm.storage import materialize, read_table
from snapwire.llm.words import WHITE_SPACE, add_counts, mix, slices, utf8, word_hashes, word_starts

CLASSES, BITS = 64, 6
END = CLASSES - 1
PAIRS = 2048
STEPS = 25
HEAD = 500_000
KEPT = 1_000_000
_pair = (mix(np.arange(CLASSES ** 2, dtype=np.uint64)) % np.uint64(PAIRS)).astype(np.int64)
_context = np.arange(CLASSES ** 2)


def _tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, context (the two classes before) and row of every token; each text ends in one end token.

    A key is the word's hash with its class in the low bits.  Before its first word a text has
    end tokens as context.
    """
    texts = part.column("text")
    hashes, first = word_hashes(texts)
    data, at = utf8(texts)
    begins, _ = word_starts(data, at)
    low = np.where((data >= 65) & (data < 91), data + 32, data)
    space = np.isin(data, list(WHITE_SPACE))
    # the last byte of a word is the last one that is no white space before the next word begins
    last = np.maximum.accumulate(np.where(space, -1, np.arange(len(data))))[np.append(begins[1:], len(data)) - 1] if len(begins) else begins
    ending = low[last].astype(np.uint64) << np.uint64(8) | np.where(last > begins, low[last - 1], 0).astype(np.uint64)
    classes = mix(ending) % np.uint64(END)
    keys = np.full(len(hashes) + part.num_rows, END, np.uint64)
    words = np.ones(len(keys), bool)
    words[first[1:] + np.arange(part.num_rows)] = False
    keys[words] = hashes & ~np.uint64(CLASSES - 1) | classes
    keys = keys.view(np.int64)
    kind = keys & CLASSES - 1
    before = np.r_[END, kind[:-1]]
    second = np.where(before == END, END, np.r_[END, before[:-1]])
    return keys, second << BITS | before, np.repeat(np.arange(part.num_rows), np.diff(first) + 1)


def count_tokens(docs: DataFrame) -> DataFrame:
    """Counts ``(context, key, n)``: of tokens by key, and where ``context`` is true of classes after their context."""

    def rows(context: bool, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for k in range(0, len(keys), 100_000):
            some = pa.array(keys[k:k + 100_000])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), context)), some, pa.array(counts[k:k + 100_000])],
                                             ["context", "key", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts = np.zeros(CLASSES ** 3, np.int64)
        keys = counts = np.zeros(0, np.int64)
        for batch in batches:
            for part in slices(batch):
                token, context, _ = _tokens(part)
                contexts += np.bincount(context << BITS | token & CLASSES - 1, minlength=len(contexts))
                new, n = np.unique(token, return_counts=True)
                keys, counts = add_counts(np.concatenate([keys, new]), np.concatenate([counts, n]))
                if len(keys) > KEPT:
                    yield from rows(False, keys, counts)
                    keys = counts = np.zeros(0, np.int64)
        yield from rows(False, keys, counts)
        seen = np.flatnonzero(contexts)
        yield from rows(True, seen, contexts[seen])

    counted = docs.select("text").mapInArrow(count, "context boolean, key long, n long")
    return counted.groupBy("context", "key").agg(F.sum("n").alias("n"))


class ClassModel:
    """Weights of the features of a context, and the class probabilities that they give."""

    def __init__(self) -> None:
        self.bias, self.skip = np.zeros(CLASSES), np.zeros((CLASSES, CLASSES))
        self.near, self.pair = np.zeros((CLASSES, CLASSES)), np.zeros((PAIRS, CLASSES))

    def log_probabilities(self, contexts: np.ndarray) -> np.ndarray:
        """Natural log probability of each class after each context."""
        x = self.bias + self.skip[contexts >> BITS] + self.near[contexts & CLASSES - 1] + self.pair[_pair[contexts]]
        x -= x.max(axis=1, keepdims=True)
        return x - np.log(np.exp(x).sum(axis=1, keepdims=True))

    def by_feature(self, contexts: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sums of per-context values over the features, in the order of the weights."""
        sums = np.zeros((1 + 2 * CLASSES + PAIRS, CLASSES))
        sums[0] = values.sum(axis=0)
        np.add.at(sums, 1 + (contexts >> BITS), values)
        np.add.at(sums, 1 + CLASSES + (contexts & CLASSES - 1), values)
        np.add.at(sums, 1 + 2 * CLASSES + _pair[contexts], values)
        return sums

    def step(self, change: np.ndarray) -> None:
        """Add a change of all weights."""
        self.bias += change[0]
        self.skip += change[1:1 + CLASSES]
        self.near += change[1 + CLASSES:1 + 2 * CLASSES]
        self.pair += change[1 + 2 * CLASSES:]


def train_classes(counts: DataFrame) -> ClassModel:
    """Fit the class softmax to ``counts(key, n)`` of classes after contexts, at most ``CLASSES ** 3`` rows.

    In every step the tasks sum the gradient over their contexts; the step is scaled by how
    often each feature is expected, which suits rare and frequent features alike.
    """
    spark, model = counts.sparkSession, ClassModel()
    # sums of gradients from few tasks reach the driver, whatever the number of partitions was
    counts = materialize(counts, "contexts").coalesce(8)
    for _ in range(STEPS):
        weights = spark.sparkContext.broadcast(model)

        def gradient(batches: Iterator[pa.RecordBatch], weights=weights) -> Iterator[pa.RecordBatch]:
            found = np.zeros((CLASSES ** 2, CLASSES))
            for batch in batches:
                key = batch.column("key").to_numpy()
                found[key >> BITS, key & CLASSES - 1] += batch.column("n").to_numpy()
            contexts = np.flatnonzero(found.any(axis=1))
            found = found[contexts]
            expected = np.exp(weights.value.log_probabilities(contexts)) * found.sum(axis=1, keepdims=True)
            sums = [weights.value.by_feature(contexts, x).ravel() for x in (found, expected)]
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in sums], ["found", "expected"])

        parts = counts.select("key", "n").mapInArrow(gradient, "found binary, expected binary").collect()
        found, expected = (sum(np.frombuffer(bytes(row[k]), np.float64) for row in parts) for k in (0, 1))
        change = (found - expected) / (np.maximum(found, expected) + 1.0)
        model.step(0.5 * change.reshape(-1, CLASSES))
        weights.unpersist()
    return model


def score_texts(docs: DataFrame, counts: DataFrame, model: ClassModel) -> DataFrame:
    """Score every row of ``docs`` by ``counts(key, n)`` of training tokens and a class model.

    Adds ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.  The counts
    of frequent tokens, of which there can be no more than ``HEAD``, go to all tasks; those of
    rare ones are joined.
    """
    spark = docs.sparkSession
    kind = F.col("key").bitwiseAND(CLASSES - 1)
    sizes = np.zeros((CLASSES, 2))
    for row in counts.groupBy(kind.alias("kind")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        sizes[row["kind"]] = row["n"], row["v"]
    total, distinct = (int(x) for x in sizes.sum(axis=0))
    frequent = F.col("n") > total // HEAD
    head = counts.where(frequent).select("key", "n").toArrow().sort_by("key")
    after = model.log_probabilities(_context) / np.log(10) - np.log10(sizes.sum(axis=1) + 1)
    shared = spark.sparkContext.broadcast((head["key"].to_numpy(), head["n"].to_numpy(), after))
    others = docs.drop("text").schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, after = shared.value
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch):
                token, context, row = _tokens(part)
                size = part.num_rows
                at = np.minimum(np.searchsorted(known, token), max(0, len(known) - 1))
                hit = known[at] == token if len(known) else np.zeros(len(token), bool)
                sums = [np.bincount(row, minlength=size), np.bincount(row, hit, size).astype(np.int64),
                        np.bincount(row[hit], np.log10(n[at[hit]] + 1.0), size), np.bincount(row, after[context, token & CLASSES - 1], size)]
                rest = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(np.bincount(row, ~hit, size))].astype(np.int32)), pa.array(token[~hit]))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(first + np.arange(size)), *map(pa.array, sums), rest],
                    [*part.schema.names[:-1], "row", "n_tokens", "n_known", "log_counts", "log_classes", "rare"])
                first += size

    schema = StructType([*others.fields, *StructType.fromDDL(
        "row long, n_tokens long, n_known long, log_counts double, log_classes double, rare array<long>").fields])
    # written once, as rows are numbered by task
    scored = materialize(docs.select(*others.names, "text").mapInArrow(score, schema), "scored")
    rare = scored.select("row", F.explode("rare").alias("key")).join(counts.where(~frequent), "key").groupBy("row").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_counts"))
    log_counts = F.col("log_counts") + F.coalesce("more_counts", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        *others.names, "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (log_counts + F.col("log_classes")).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of all documents under a model of six sevenths of them, beside a unigram baseline.

    Null texts count as empty: one end token.  ``base_score`` gives each token its count in
    training plus one, over all tokens, the distinct ones and one; ``score`` is the model's.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", held_out(7, 2).alias("held_out"), "text")
    counts = materialize(count_tokens(docs.where("not held_out")), "counts")
    model = train_classes(counts.where("context").select("key", "n"))
    return score_texts(docs, counts.where("not context").select("key", "n"), model)
