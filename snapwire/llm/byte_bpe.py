"""Byte-level BPE encoding by prefix dynamic programming, and decoding.

The BPE encoding of every prefix of a piece ends in exactly one token, and the rest of that
encoding is the encoding of the shorter prefix before it.  So one token per prefix describes
all encodings: appending bytes only adds entries, and an edit only redoes those behind it.
A token may end a prefix when it can stand behind the last token of the rest, which a small
test on the two tokens decides.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwire.llm.storage import read_table
from snapwire.llm.words import slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# entries of each cache, which make up 100 MB in a Python worker at most
REMEMBERED = 300_000
REMEMBERED_PREFIXES = 200_000
NEVER = 1 << 60


class BytePairEncoder:
    """Encodes pieces of text with a rank table (token bytes to rank, the lowest merged first)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        self._edges: dict[tuple[int, bool], list[tuple[bytes, int]]] = {}
        self._fits: dict[int, bool] = {}
        self._last: dict[bytes, int] = {}
        self._pieces: dict[str, bytes] = {}

    def _edge(self, token: int, right: bool) -> list[tuple[bytes, int]]:
        """The parts that stand at one edge of a token while it is merged, each with the rank of the merge that ends it."""
        found = self._edges.get((token, right))
        if found is None:
            whole, found = self.tokens[token], [(self.tokens[token], NEVER)]
            for cut in range(1, len(whole)):
                a, b = self.ranks.get(whole[:cut]), self.ranks.get(whole[cut:])
                if a is not None and b is not None and max(a, b) < token and self._apart(a, b, token):
                    inner = self._edge(b if right else a, right)
                    found = [*inner[:-1], (inner[-1][0], token), *found]
                    break
            self._edges[token, right] = found
        return found

    def _apart(self, a: int, b: int, until: int) -> bool:
        """Whether no merge of a rank below ``until`` joins bytes of token ``a`` with bytes of ``b`` behind it."""
        left, right = self._edge(a, True), self._edge(b, False)
        i = k = 0
        while i < len(left) and k < len(right):
            (x, x_ends), (y, y_ends) = left[i], right[k]
            rank = self.ranks.get(x + y, NEVER)
            # of equal merges the leftmost comes first: inside a before this one, this one before any inside b
            if rank < until and rank < x_ends and rank <= y_ends:
                return False
            if x_ends <= y_ends:
                i += 1
            else:
                k += 1
        return True

    def fits(self, a: int, b: int) -> bool:
        """Whether token ``b`` can follow token ``a`` in an encoding."""
        key = a << 32 | b
        known = self._fits.get(key)
        if known is None:
            if len(self._fits) > REMEMBERED:
                self._fits.clear()
            known = self._fits[key] = self._apart(a, b, NEVER)
        return known

    def last_tokens(self, piece: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of each non-empty prefix's encoding.

        ``known`` holds those of a common beginning: give all of an earlier result to append
        bytes, or the part before an edit to encode the edited piece.
        """
        last, ranks, stored = list(known or ()), self.ranks, self._last
        for end in range(len(last) + 1, len(piece) + 1):
            head = piece[:end] if end <= 24 else None
            token = stored.get(head) if head else None
            if token is None:
                for begin in range(max(0, end - self.longest), end):
                    token = ranks.get(piece[begin:end])
                    if token is not None and (not begin or self.fits(last[begin - 1], token)):
                        break
                if head:
                    stored[head] = token
            last.append(token)
        return last

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one piece."""
        last, ids, end = self.last_tokens(piece), [], len(piece)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers; each match of the split pattern is encoded by itself."""
        pieces, known = _split(text), self._pieces
        try:
            return b"".join(map(known.__getitem__, pieces))
        except KeyError:
            if len(known) > REMEMBERED:
                known.clear()
            if len(self._last) > REMEMBERED_PREFIXES:
                self._last.clear()
            for piece in pieces:
                if piece not in known:
                    known[piece] = np.array(self.encode_piece(piece.encode()), np.int32).tobytes()
            return b"".join(map(known.__getitem__, pieces))

    def forget(self) -> None:
        """Free what is remembered of texts, so that an idle Python worker does not hold it."""
        self._pieces.clear()
        self._last.clear()
        pa.default_memory_pool().release_unused()


_split = regex.compile(SPLIT_PATTERN).findall


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """The rank table in a file of lines ``base64(token) rank``."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


@lru_cache(maxsize=2)
def _encoder(lines: bytes) -> BytePairEncoder:
    return BytePairEncoder(read_ranks(lines))


def _rank_lines(spark: SparkSession, rank_file: str | None):
    """The rank file, sent once to every executor; a vocabulary has a fixed size of about a megabyte."""
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _encode(lines: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(lines)
    for batch in batches:
        for part in slices(batch):
            ids = [encoder.encode(text or "") for text in part.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            values = pa.array(np.frombuffer(b"".join(ids), np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], ["doc_id", "ids"])
    encoder.forget()


def _decode(lines: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokens = _encoder(lines).tokens
    table = pa.array([tokens.get(k) for k in range(max(tokens) + 1)], pa.binary())
    for batch in batches:
        for begin in range(0, batch.num_rows, 500):
            part = batch.slice(begin, 500)
            ids = part.column("ids")
            ids = pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), table.take(ids.flatten()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("ids"), pc.binary_join(ids, b"")], ["doc_id", "ids", "decoded"])


def encode_texts(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``doc_id`` and the token ``ids`` (array<int>) of every whole text; null counts as empty, which has no ids."""
    lines = _rank_lines(docs.sparkSession, rank_file)
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _encode(lines.value, batches), "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``encoded(doc_id, ids)`` with the bytes that the ids stand for as ``decoded``; an unknown id fails."""
    lines = _rank_lines(encoded.sparkSession, rank_file)
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: _decode(lines.value, batches), "doc_id long, ids array<int>, decoded binary")


def encode_and_decode(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """:func:`encode_texts` and :func:`decode_ids` in one step, which needs half the Python workers."""
    lines = _rank_lines(docs.sparkSession, rank_file)
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _decode(lines.value, _encode(lines.value, batches)), "doc_id long, ids array<int>, decoded binary")


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document: token counts, and digests of the ids and of the decoded bytes."""
    return encode_and_decode(read_table(spark, folder, "documents")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
