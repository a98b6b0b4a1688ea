"""Ranked search of all documents for a set of queries: accumulators for short lists, skipping over long ones.

Each task turns its documents into inverted lists of the queries' terms, a bounded segment at a
time, and answers every query on them.  The short lists of a query are summed term at a time
into accumulators.  These then act as one more list with a bound, next to the long lists, which
are read document at a time: documents whose bounds cannot reach the best ones so far are
skipped.  Scores are whole numbers, so that the result does not depend on the order of summing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapwire.llm.storage import read_table
from snapwire.llm.words import slices, utf8, word_hashes

BEST = 50
# characters of the queries that go to all tasks at once; longer sets of queries read the documents again
QUERY_CHARS = 10_000_000
SEGMENT_POSTINGS = 2_000_000
# lists with at most one in so many documents of a segment are short
SHORT = 32
WINDOW = 2048
GROUPS = 1000

_as_space = np.arange(256, dtype=np.uint8)
_as_space[[k for k in range(128) if not chr(k).isalnum()]] = 32


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term of every text, in order; and the index of each text's first term.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
    """
    data, at = utf8(texts)
    return word_hashes(pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(_as_space[data])]))


class Queries:
    """The distinct terms of a set of queries, and each query as indexes into them."""

    def __init__(self, items: list[tuple[int, str | None]]):
        texts: dict[int, list[str]] = {}
        for item, text in items:
            texts.setdefault(item, []).append(text or "")
        self.ids = list(texts)
        hashes, first = term_hashes(pa.array([" ".join(texts[item]) for item in self.ids], pa.string()))
        self.terms, index = np.unique(hashes, return_inverse=True)
        self.of_item = [np.unique(index[a:b]) for a, b in zip(first[:-1], first[1:])]

    def postings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where the texts hold terms of the queries: ``(term, text, occurrences)`` by term and text; and each text's length in terms."""
        hashes, first = term_hashes(texts)
        lengths = np.diff(first)
        if not len(self.terms) or not len(hashes):
            return *(np.zeros(0, np.int64),) * 3, lengths
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        hit = np.flatnonzero(self.terms[at] == hashes)
        text = np.searchsorted(first, hit, "right") - 1
        keys, tf = np.unique(at[hit] * len(lengths) + text, return_counts=True)
        return keys // len(lengths), keys % len(lengths), tf, lengths


class Ranking:
    """The best documents of every query so far, and the statistics that scores depend on."""

    def __init__(self, queries: Queries, found_in: np.ndarray, documents: int, occurrences: int, best: int = BEST):
        self.queries, self.documents, self.occurrences, self.best = queries, documents, occurrences, best
        self.weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in found_in.tolist()]
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]

    def add(self, ids: np.ndarray, lengths: np.ndarray, term: np.ndarray, doc: np.ndarray, tf: np.ndarray) -> None:
        """Answer all queries on a segment: its documents, and its postings by term and document."""
        if not len(term):
            return
        size = 50 + 50 * lengths * self.documents // self.occurrences
        impact = 1_000_000_000 * tf // (1000 * tf + 20 * size[doc])
        present, starts = np.unique(term, return_index=True)
        most = np.maximum.reduceat(impact, starts).tolist()
        lists = {t: (self.weights[t] * m, self.weights[t], doc[a:b], impact[a:b]) for t, m, a, b in zip(
            present.tolist(), most, starts, np.append(starts[1:], len(term))) if self.weights[t] > 0}
        for item, terms in enumerate(self.queries.of_item):
            own = [lists[t] for t in terms if t in lists]
            if own:
                self._search(item, ids, own)

    def _search(self, item: int, ids: np.ndarray, lists: list[tuple[int, int, np.ndarray, np.ndarray]]) -> None:
        """Rank one query's lists ``(bound, weight, documents, impacts)``."""
        sums = np.zeros(len(ids), np.int64)
        long = []
        for bound, weight, docs, impact in lists:
            if len(docs) * SHORT <= len(ids):
                sums[docs] += weight * impact
            else:
                long.append((bound, weight, docs, impact))
        long.sort(key=lambda x: -x[0])
        # the most that the lists from each one on can add
        rest = np.cumsum([0, *(x[0] for x in reversed(long))])[::-1]
        # so many documents score at least their accumulators already
        summed = int(np.partition(sums, -self.best)[-self.best]) if len(sums) >= self.best else 0
        for begin in range(0, len(ids), WINDOW):
            scores = self.found[item][0]
            bar = max(1, summed, int(scores[-1]) if len(scores) == self.best else 0)
            window = sums[begin:begin + WINDOW]
            if int(window.max()) + rest[0] < bar:
                continue
            # documents that are in none of the accumulators and the first lists cannot reach the bar
            open_ = (window > 0) & (window + rest[0] >= bar)
            for k in range(int((rest >= bar).sum())):
                docs = long[k][2]
                a, b = np.searchsorted(docs, (begin, begin + WINDOW))
                open_[docs[a:b] - begin] = True
            at = np.flatnonzero(open_)
            score, at = window[at], at + begin
            for k, (_, weight, docs, impact) in enumerate(long):
                able = score + rest[k] >= bar
                at, score = at[able], score[able]
                place = np.minimum(np.searchsorted(docs, at), len(docs) - 1)
                score = score + np.where(docs[place] == at, weight * impact[place], 0)
            self._keep(item, score[score >= bar], ids[at[score >= bar]])

    def _keep(self, item: int, score: np.ndarray, ids: np.ndarray) -> None:
        if len(score):
            score, ids = np.concatenate([self.found[item][0], score]), np.concatenate([self.found[item][1], ids])
            order = np.lexsort((ids, -score))[:self.best]
            self.found[item] = score[order], ids[order]


def _statistics(docs: DataFrame, queries) -> tuple[np.ndarray, int, int]:
    """In how many documents each term of the queries occurs, the number of documents with a term, and that of all their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(queries.value.terms) + 2, np.int64)
        for batch in batches:
            for part in slices(batch):
                term, _, _, lengths = queries.value.postings(part.column("text"))
                counts[:-2] += np.bincount(term, minlength=len(counts) - 2)
                counts[-2:] += (lengths > 0).sum(), lengths.sum()
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["term", "n"])

    rows = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(queries.value.terms) + 2, np.int64)
    counts[rows.column("term").to_numpy()] = rows.column("n").to_numpy()
    return counts[:-2], int(counts[-2]), int(counts[-1])


def _best_documents(docs: DataFrame, items: list[tuple[int, str | None]], best: int) -> DataFrame:
    """``item_id, doc_id, score`` of the best documents of each task."""
    context = docs.sparkSession.sparkContext
    queries = context.broadcast(Queries(items))
    statistics = context.broadcast(_statistics(docs, queries))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking, held = Ranking(queries.value, *statistics.value, best), []

        def rank() -> None:
            ids, term, doc, tf, lengths = zip(*held)
            first = np.cumsum([0, *map(len, ids)])
            term, doc = np.concatenate(term), np.concatenate([d + f for d, f in zip(doc, first)])
            order = np.argsort(term, kind="stable")
            ranking.add(np.concatenate(ids), np.concatenate(lengths), term[order], doc[order], np.concatenate(tf)[order])
            held.clear()

        for batch in batches:
            for part in slices(batch):
                held.append((part.column("doc_id").cast(pa.int64()).to_numpy(), *queries.value.postings(part.column("text"))))
                if sum(len(x[1]) + len(x[0]) for x in held) > SEGMENT_POSTINGS:
                    rank()
        if held:
            rank()
        for item, (score, ids) in zip(queries.value.ids, ranking.found):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(score)],
                                                 ["item_id", "doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for the text of each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Takes ``docs(doc_id, text, ...)`` and ``items(item_id, text, ...)``.  A document scores by the
    item's terms that it holds: rare ones count more, and so do repeated ones in a short text.
    Documents without any are not ranked; equal scores rank by ascending doc_id.

    Null texts have no terms.  Rows without a doc_id or item_id are left out.  Rows that repeat a
    doc_id are documents of their own; rows that repeat an item_id make one item with all their terms.
    """
    docs, items = docs.where("doc_id is not null"), items.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
    parts, found = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS)), None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        one = _best_documents(docs, [tuple(row) for row in rows], best)
        found = one if found is None else found.unionByName(one)
    # groups of tasks first, so that an item's rows do not all meet at once
    found = found.withColumn("group", F.spark_partition_id() % GROUPS)
    for groups in (["item_id", "group"], ["item_id"]):
        order = Window.partitionBy(*groups).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return found.select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The documents nearest to every item of the ``benchmark`` table, out of the whole ``documents`` table."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
