"""How many tokens texts have under a SentencePiece BPE model, without encoding every text.

No piece of such a model reaches across the beginning of a word or a line break, so a text's
count is the sum over its pre-tokens.  Every distinct pre-token of the corpus is encoded once;
its count is then joined to the frequencies of the pre-tokens in each document.  Frequent
pre-tokens, whose number has a bound, go to all tasks; the others meet their documents in a
shuffle join, where each has few rows.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwire.llm.storage import materialize, read_table
from snapwire.llm.words import slices

MODEL = "piece_bpe_32k.model"
LIMIT = 4096
# a pre-token with at least one in so many of all occurrences is frequent, so there are no more than this
FREQUENT = 1_000_000
FREQUENT_CHARS = 64
HELD = 300_000
LONG_TEXT = 1_000_000
SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

_pre_tokens = re.compile("\n| *[^ \n]+| +").findall
_next_word = re.compile("(?<! )[ \n]").search


def pre_tokens(text: str) -> Iterator[list[str]]:
    """The pre-tokens of a text, a bounded part of it at a time; each is a line break, or a word with the spaces before it."""
    text = " " + text.replace(SPACE, " ") if text else ""
    begin = 0
    while begin < len(text):
        end = len(text)
        if end - begin > LONG_TEXT:
            cut = _next_word(text, begin + LONG_TEXT)
            end = cut.start() if cut else end
        yield _pre_tokens(text, begin, end)
        begin = end


@lru_cache(maxsize=2)
def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    for k in range(processor.get_piece_size()):
        piece = processor.id_to_piece(k)
        if SPACE in piece.lstrip(SPACE) or ("\n" in piece and piece != "\n"):
            raise ValueError(f"piece {piece!r} reaches across pre-tokens: texts cannot be counted by them")
    return processor


def piece_counts(pieces: list[str], model: bytes) -> list[int]:
    """The number of tokens of each pre-token inside a text."""
    processor = _processor(model)
    # behind a line break a pre-token is encoded as inside a text
    alone = len(processor.encode("\n"))
    return [len(ids) - alone for ids in processor.encode(["\n" + piece for piece in pieces], num_threads=1)]


def _count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def held() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["piece", "n"])

    for batch in batches:
        for part in slices(batch):
            for text in part.column("text").to_pylist():
                for found in pre_tokens(text or ""):
                    counts.update(found)
            if len(counts) > HELD:
                yield held()
                counts.clear()
    yield held()


def count_tokens(docs: DataFrame, model_file: str | None = None, limit: int = LIMIT) -> DataFrame:
    """Token counts of whole texts: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``).

    Takes ``docs(doc_id, text, ...)`` and returns one row for each, also where rows repeat or
    have no doc_id.  Null counts as empty, and an empty text has no tokens.  Begin and end marks
    are not counted, and the names of special tokens inside a text are ordinary text.

    ``model_file`` is a SentencePiece BPE model without normalisation, by default
    ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``.  A model with pieces that reach
    across words is refused.
    """
    spark = docs.sparkSession
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "piece"):
                tokens = pa.array(piece_counts(part.column("piece").to_pylist(), model.value), pa.int64())
                yield pa.RecordBatch.from_arrays([*part.columns, tokens], ["piece", "n", "tokens"])

    occurrences = docs.select("text").mapInArrow(_count_pre_tokens, "piece string, n long")
    pieces = materialize(occurrences.groupBy("piece").agg(F.sum("n").alias("n")).mapInArrow(
        encode, "piece string, n long, tokens long"), "pieces")
    total = pieces.agg(F.sum("n")).first()[0] or 0
    often = (F.col("n") * FREQUENT >= total) & (F.length("piece") <= FREQUENT_CHARS)
    rows = pieces.where(often).select("piece", "tokens").toArrow()
    frequent = spark.sparkContext.broadcast(dict(zip(*(column.to_pylist() for column in rows.columns))))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value
        for batch in batches:
            for part in slices(batch):
                sizes, sums, rare = [], [], []
                for text in part.column("text").to_pylist():
                    counts: Counter[str] = Counter()
                    for found in pre_tokens(text or ""):
                        counts.update(found)
                    sizes.append(len((text or "").encode()))
                    sums.append(sum(n * known[piece] for piece, n in counts.items() if piece in known))
                    rare.append([(piece, n) for piece, n in counts.items() if piece not in known])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()),
                     pa.array(rare, pa.map_(pa.string(), pa.int64()))], ["doc_id", "n_bytes", "known", "rare"])

    parts = materialize(docs.select("doc_id", "text").mapInArrow(
        frequencies, "doc_id long, n_bytes long, known long, rare map<string, long>").withColumn(
        "row", F.monotonically_increasing_id()), "frequencies")
    others = parts.select("row", F.explode("rare").alias("piece", "times")).join(
        pieces.where(~often).select("piece", "tokens"), "piece").groupBy("row").agg(F.sum(F.expr("times * tokens")).alias("others"))
    n_tokens = F.col("known") + F.coalesce("others", F.lit(0))
    return parts.drop("rare").join(others, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the whole ``documents`` table."""
    return count_tokens(read_table(spark, folder, "documents"))
