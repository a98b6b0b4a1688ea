"""Passages that repeat across documents, by minwise anchors of paragraphs.

A paragraph is any run of ``PARAGRAPH`` words, wherever it begins, so that passages are found
whatever stands around them.  A changed word breaks ``SHINGLE`` shingles of a paragraph, so two
paragraphs are similar when they have ``RUN`` words in a row in common.  Every such run is named
by its anchor, the minwise one of its runs of ``ANCHOR`` words, which neighbouring runs mostly
share.  Only where an anchor repeats are whole runs compared: documents with the same run have
a similar paragraph for certain, so that each needs to meet just the first of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwire.llm.components import connected_components
from snapwire.llm.storage import materialize, read_table
from snapwire.llm.words import mix, slices, utf8, word_hashes, word_starts

PARAGRAPH = 40
SHINGLE = 5
SIMILAR = 0.8
RUN = 36
ANCHOR = 20
_RUNS = PARAGRAPH - SHINGLE + 1


def _shingle_runs(hashes: np.ndarray, words: int = SHINGLE) -> np.ndarray:
    """The hash of the words from each place on, ``words`` of them."""
    size = max(0, len(hashes) - words + 1)
    runs = np.zeros(size, np.uint64)
    for k in range(words):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + size]
    return mix(runs)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` values from each place on."""
    step = 1
    while 2 * step <= width:
        values, step = np.minimum(values[:-step], values[step:]), 2 * step
    return np.minimum(values[:len(values) - (width - step)], values[width - step:])


def _anchors(hashes: np.ndarray) -> np.ndarray:
    """The anchor of the ``RUN`` words from each place on."""
    return _least(_shingle_runs(hashes, ANCHOR), RUN - ANCHOR + 1)


def paragraph_keys(docs: DataFrame) -> DataFrame:
    """The anchors ``(doc_id, key)`` of all paragraphs of every text."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, first = word_hashes(part.column("text"))
                if len(hashes) < PARAGRAPH:
                    continue
                key = _anchors(hashes)
                row = np.repeat(np.arange(part.num_rows), np.diff(first))[:len(key)]
                inside = (np.arange(len(row)) + RUN <= first[1:][row]) & (np.diff(first)[row] >= PARAGRAPH)
                new = inside & np.r_[True, (key[1:] != key[:-1]) | (row[1:] != row[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row[new])), pa.array(key[new].view(np.int64))], ["doc_id", "key"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(keys, "doc_id long, key long")


def _runs_at(texts: DataFrame, summed: bool) -> DataFrame:
    """The runs of ``texts(doc_id, text, keys)`` that have one of the anchors ``keys``, ``(doc_id, key, run)``.

    With ``summed``, neighbouring runs of one anchor are one row: equal rows stand for equal runs.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, first = word_hashes(part.column("text"))
                out = []
                for doc, wanted, a, b in zip(part.column("doc_id").to_pylist(), part.column("keys"), first[:-1], first[1:]):
                    if b - a < PARAGRAPH:
                        continue
                    key, run = _anchors(hashes[a:b]), mix(_shingle_runs(hashes[a:b], RUN))
                    if summed:
                        heads = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
                        key, run = key[heads], np.add.reduceat(run, heads)
                    at = np.isin(key.view(np.int64), wanted.values.to_numpy(zero_copy_only=False))
                    out.append((np.full(at.sum(), doc), key[at].view(np.int64), run[at].view(np.int64)))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*out)], ["doc_id", "key", "run"])

    return texts.select("doc_id", "text", "keys").mapInArrow(runs, "doc_id long, key long, run long")


def _with_first(rows: DataFrame, firsts: DataFrame, on: list[str]) -> DataFrame:
    """Pairs ``(doc_id, first_id)`` of each document in ``rows`` and the first one that has the same ``on``."""
    return rows.join(firsts.where("first_id < last_id").select(*on, "first_id"), on).where("doc_id <> first_id").select("doc_id", "first_id")


def _similar_pairs(texts: DataFrame) -> DataFrame:
    """Pairs ``(doc_id, first_id)`` that between them show every run that a document of ``texts`` shares with another."""
    ends = [F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")]
    around = materialize(_runs_at(texts, summed=True), "around")
    holders = materialize(around.groupBy("key", "run").agg(*ends), "holders")
    # an anchor with other words around it elsewhere: single runs can still be equal, the first document with each stands for all
    differing = holders.groupBy("key").agg(F.min("run").alias("a"), F.max("run").alias("b")).where("a < b").select("key")
    partly = holders.join(differing, "key").groupBy(F.col("first_id").alias("doc_id")).agg(F.collect_set("key").alias("keys"))
    single = materialize(_runs_at(texts.select("doc_id", "text").join(partly, "doc_id"), summed=False).select("doc_id", "run"), "single")
    # documents with less in a row in common can still be near copies, with a word put in
    return _with_first(around, holders, ["key", "run"]).unionByName(
        _with_first(around, around.groupBy("key").agg(*ends), ["key"])).unionByName(
        _with_first(single, single.groupBy("run").agg(*ends), ["run"])).distinct()


def _shared_spans(own: np.ndarray, other: np.ndarray) -> list[tuple[int, int]]:
    """Word ranges of ``own`` made of paragraphs that have their like in ``other``.

    A paragraph's like shares enough shingles for a Jaccard similarity of ``SIMILAR``.
    """
    runs = _shingle_runs(own)
    if len(runs) < _RUNS:
        return []
    common = np.r_[0, np.cumsum(np.isin(runs, _shingle_runs(other)))]
    alike = np.flatnonzero(common[_RUNS:] - common[:-_RUNS] >= 2 * SIMILAR / (1 + SIMILAR) * _RUNS)
    if not len(alike):
        return []
    breaks = np.flatnonzero(np.diff(alike) > PARAGRAPH)
    return [(int(alike[a]), int(alike[b]) + PARAGRAPH) for a, b in zip(np.r_[0, breaks + 1], np.r_[breaks, len(alike) - 1])]


def _confirm(pairs: DataFrame) -> DataFrame:
    """Repeated spans, in code points, of ``pairs(doc_id, text, first_id, first_text)`` on both sides."""

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for k in range(batch.num_rows):
                part = batch.slice(k, 1)
                sides = [(part.column(i)[0].as_py(), part.column(i + 1)) for i in (0, 2)]
                words = [word_hashes(text)[0] for _, text in sides]
                for (doc, text), own, other, again in zip(sides, words, words[::-1], (True, False)):
                    if shared := _shared_spans(own, other):
                        data, at = utf8(text)
                        begins = np.append(word_starts(data, at)[0], len(data))
                        points = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
                        found += [(doc, sides[1][0], int(points[begins[a]]), int(points[begins[b]]), again) for a, b in shared]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], ["doc_id", "first_id", "start", "end", "again"])

    return pairs.select("doc_id", "text", "first_id", "first_text").mapInArrow(
        spans, "doc_id long, first_id long, start long, end long, again boolean")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``docs(doc_id, text)`` of 40 or more words that other documents have too.

    One row per document that has any: ``doc_id``, ``cluster_id`` (the smallest doc_id of the
    documents that shared passages connect), ``passages`` (start and end in code points, merged
    and in order; a span ends where the next word begins) and ``removable`` (those that an
    earlier document has, all but the first copy).  Every document is compared with the first
    one that has the same run of words, so a passage that very many documents share costs each
    of them one comparison.  Null, empty and short texts and rows without a doc_id have no passages; rows
    that repeat a doc_id count as one document.
    """
    keys = materialize(paragraph_keys(docs), "keys")
    repeated = keys.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("key")
    wanted = keys.join(repeated, "key").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    texts = materialize(docs.select("doc_id", "text").join(wanted, "doc_id"), "texts")
    pairs = materialize(_similar_pairs(texts), "pairs")
    texts = texts.drop("keys")
    both = pairs.join(texts, "doc_id").join(texts.select(F.col("doc_id").alias("first_id"), F.col("text").alias("first_text")), "first_id")
    spans = materialize(_confirm(both), "spans")
    clusters = connected_components(spans.select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")).distinct())
    merge = """aggregate(array_sort({}), cast(array() as array<struct<start: bigint, `end`: bigint>>), (s, x) ->
        if(size(s) > 0 and x.start <= s[size(s) - 1].`end`,
           concat(slice(s, 1, size(s) - 1), array(struct(s[size(s) - 1].start as start, greatest(s[size(s) - 1].`end`, x.`end`) as `end`))),
           array_append(s, struct(x.start as start, x.`end` as `end`))))"""
    span = F.struct("start", "end")
    return spans.select("doc_id", "start", "end", "again").distinct().groupBy("doc_id").agg(
        F.collect_list(span).alias("all"), F.collect_list(F.when(F.col("again"), span)).alias("again")).join(
        clusters.select(F.col("id").alias("doc_id"), F.col("component").alias("cluster_id")), "doc_id").select(
        "doc_id", "cluster_id", F.expr(merge.format("all")).alias("passages"), F.expr(merge.format("again")).alias("removable"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of the whole ``documents`` table."""
    return repeated_passages(read_table(spark, folder, "documents"))
