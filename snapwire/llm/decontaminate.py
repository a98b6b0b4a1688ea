"""Documents that contain benchmark items: BM25 retrieval with block-max WAND, then an overlap check.

The benchmark items are the index and every passage of every training document is a query.
A term's weight in an item is its share of the item's own BM25 score, so a passage that
holds the whole item scores 1 and one threshold serves all items.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwire.llm.storage import read_table
from snapwire.llm.words import slices, utf8, word_hashes, word_starts

THRESHOLD = 0.6
OVERLAP = 0.5
SHARD_ITEMS = 500
BLOCK = 4
K1, B = 1.2, 0.75


def _words(text: str) -> list[str]:
    return re.findall(r"\w+", text.lower())


def _runs(words: list[str], n: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[k:] for k in range(n))))


def _share(part: list[str], whole: list[str]) -> float:
    """The share of the distinct three-word runs of ``part``, or of its one shorter run, that ``whole`` has too."""
    n = min(3, len(part))
    return len((runs := _runs(part, n)) & _runs(whole, n)) / len(runs) if n else 1.0


class ItemIndex:
    """An inverted index of benchmark items ``(item_id, question, answer)`` with the largest weight of each block of items."""

    def __init__(self, items: list[tuple[int, str, str]]):
        items = [x for x in items if _words(f"{x[1]} {x[2]}")]
        self.ids = [x[0] for x in items]
        self.question, self.answer = [_words(x[1]) for x in items], [_words(x[2]) for x in items]
        hashes, first = word_hashes(pa.array([f"{x[1]} {x[2]}" for x in items], pa.string()))
        lengths = np.diff(first)
        self.longest = int(lengths.max(initial=1))
        item = np.repeat(np.arange(len(items)), lengths)
        self.terms, term = np.unique(hashes, return_inverse=True)
        pairs, tf = np.unique(term * len(items) + item, return_counts=True) if len(items) else (term, term)
        term, item = pairs // max(1, len(items)), pairs % max(1, len(items))
        found_in = np.bincount(term, minlength=len(self.terms))
        idf = np.log1p((len(items) - found_in + 0.5) / (found_in + 0.5))
        weight = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[item] / max(1.0, lengths.mean() if len(items) else 1)))
        weight /= np.bincount(item, weight, len(items))[item]
        blocks = -(-len(items) // BLOCK)
        self.block_max = np.zeros((len(self.terms), blocks), np.float32)
        np.maximum.at(self.block_max, (term, item // BLOCK), weight.astype(np.float32) * np.float32(1.000001))
        starts = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.postings = [(item[a:b].tolist(), weight[a:b].tolist()) for a, b in zip(starts[:-1], starts[1:])]
        # words of many items say little: what they can add to any item of a block is taken off the bar for the others
        self.common = found_in > max(2, len(items) // 25)
        shares = np.bincount(item, weight * self.common[term], len(items))
        self.bar = np.full(blocks, THRESHOLD, np.float32)
        np.minimum.at(self.bar, np.arange(len(items)) // BLOCK, (THRESHOLD - shares - 1e-5).astype(np.float32))

    def candidates(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Passages ``(text, first word, end word)`` that can reach the threshold in some block of items.

        Passages are two steps long and begin at every step of as many words as the longest
        item has, so any occurrence lies within one.
        """
        step, lengths = self.longest, np.diff(first)
        chunks = -(-lengths // step)
        chunk_of = np.cumsum(chunks) - chunks
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        hit = np.flatnonzero((self.terms[at] == hashes) & ~self.common[at])
        text = np.searchsorted(first, hit, "right") - 1
        chunk = chunk_of[text] + (hit - first[text]) // step
        sums = np.zeros((int(chunks.sum()) + 1, len(self.bar)), np.float32)
        if len(hit):
            heads = np.flatnonzero(np.r_[True, chunk[1:] != chunk[:-1]])
            sums[chunk[heads]] = np.add.reduceat(self.block_max[at[hit]], heads, axis=0)
        owner = np.repeat(np.arange(len(lengths)), chunks)
        both = sums[:-1].copy()
        both[:-1] += sums[1:-1] * (owner[1:] == owner[:-1])[:, None]
        for k in np.flatnonzero((both >= self.bar).any(axis=1)):
            begin = int(first[owner[k]] + (k - chunk_of[owner[k]]) * step)
            yield int(owner[k]), begin, int(min(begin + 2 * step, first[owner[k] + 1]))

    def search(self, hashes: np.ndarray) -> list[tuple[int, float]]:
        """All items ``(index, score)`` that the passage's words score at the threshold or above, by block-max WAND."""
        hashes = np.unique(hashes)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        found, cursors = [], [[self.postings[t][0][0], 0, t] for t in at[self.terms[at] == hashes].tolist()]
        most = self.block_max.max(axis=1)
        while cursors:
            cursors.sort()
            bound = 0.0
            for k, (item, _, term) in enumerate(cursors):
                bound += most[term]
                if bound >= THRESHOLD:
                    break
            else:
                break
            while k + 1 < len(cursors) and cursors[k + 1][0] == item:
                k += 1
            ahead, block = cursors[:k + 1], item // BLOCK
            if self.block_max[[c[2] for c in ahead], block].sum() < THRESHOLD:
                # no item up to the block's end or the next list's item can reach the threshold
                target = min((block + 1) * BLOCK, cursors[k + 1][0] if k + 1 < len(cursors) else len(self.ids))
            elif ahead[0][0] == item:
                score = sum(self.postings[c[2]][1][c[1]] for c in ahead)
                if score >= THRESHOLD:
                    found.append((item, score))
                target = item + 1
            else:
                target = item
            for c in ahead:
                items = self.postings[c[2]][0]
                c[1] = bisect_left(items, target, c[1])
                c[0] = items[c[1]] if c[1] < len(items) else -1
            cursors = [c for c in cursors if c[0] >= 0]
        return found

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int, float, float, float]]:
        """``(text, item_id, score, question overlap, answer overlap)`` of each text and item it contains."""
        hashes, first = word_hashes(texts)
        if not len(hashes) or not len(self.terms):
            return
        data, ends = utf8(texts)
        begins = np.append(word_starts(data, ends)[0], len(data))
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for text, a, b in self.candidates(hashes, first):
            if found := self.search(hashes[a:b]):
                own = _words(data[begins[a]:min(begins[b], ends[text + 1])].tobytes().decode())
                for item, score in found:
                    asked, answered = _share(self.question[item], own), _share(self.answer[item], own)
                    if asked >= OVERLAP and answered >= OVERLAP:
                        key = text, self.ids[item]
                        best[key] = max(best.get(key, (0.0, 0.0, 0.0)), (float(score), asked, answered))
        for (text, item), values in best.items():
            yield text, item, *values


def benchmark_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The benchmark items found in each document: ``doc_id, item_id, score, question_overlap, answer_overlap``.

    ``items`` has ``item_id``, ``question`` and ``answer``; null fields count as empty and an
    empty answer always overlaps.  Items without a word, and texts that are null or empty, match
    nothing.  An item leaks where a passage holds at least 60 % of its BM25 weight, and half of
    the three-word runs of its question and of its answer.  Rows that repeat give repeated rows.

    The index goes to the executors in shards of about ``SHARD_ITEMS`` items, each of which reads
    the documents once, so its size in memory is bounded however many items there are.
    """
    spark, result = docs.sparkSession, None
    shards = max(1, -(-items.count() // SHARD_ITEMS))
    for shard in range(shards):
        rows = items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(shards)) == shard).select(
            "item_id", F.coalesce("question", F.lit("")), F.coalesce("answer", F.lit(""))).collect()
        index = spark.sparkContext.broadcast(ItemIndex([tuple(row) for row in rows]))

        def find(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    found = list(index.value.leaks(part.column("text")))
                    if found:
                        text, item, *values = zip(*found)
                        yield pa.RecordBatch.from_arrays(
                            [part.column("doc_id").take(pa.array(text)), pa.array(item, pa.int64()),
                             *(pa.array(v, pa.float64()) for v in values)],
                            ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        leaks = docs.select("doc_id", "text").mapInArrow(
            find, "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")
        result = leaks if result is None else result.unionByName(leaks)
    return result


def question_and_answer(benchmark: DataFrame) -> DataFrame:
    """Items whose ``text`` holds both: the last sentence is the answer; a single sentence is a question only."""
    last = r"(?s)^(.*[.!?])\s+(\S.*)$"
    return benchmark.select(
        "item_id", F.when(F.col("text").rlike(last), F.regexp_extract("text", last, 1)).otherwise(F.col("text")).alias("question"),
        F.regexp_extract("text", last, 2).alias("answer"))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items contained in the whole ``documents`` table."""
    return benchmark_leaks(read_table(spark, folder, "documents"), question_and_answer(read_table(spark, folder, "benchmark")))
