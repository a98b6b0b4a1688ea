"""Token counts against the library that owns the model."""

import os

import pytest
import sentencepiece

from snapwire.llm import token_counts

# made-up texts with odd white space, names of special tokens, control characters and long runs
TEXTS = ["", " ", "  ", "a b", "a  b ", " a", "\n", "a\nb", "\n\n a", "<s> </s> <unk>", "\N{LOWER ONE EIGHTH BLOCK}a  b ",
         "日本語テスト 123 456", "\x00 a\x00b", "tab\tx\r\n y", "é" * 9000, "😀 " * 100, " \n \n", "　x \xa0y", "<0x0A>", None,
         "the same words " * 3000]


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL))


@pytest.mark.parametrize("frequent", [token_counts.FREQUENT, 20])
def test_counts_equal_the_library(spark, processor, monkeypatch, frequent):
    monkeypatch.setattr(token_counts, "FREQUENT", frequent)
    # repeated rows, a row without id, and an extra column whose name is used inside
    rows = [*enumerate(TEXTS), (3, "a b"), (None, "a b")]
    docs = spark.createDataFrame([(k, text, "own") for k, text in rows], "doc_id long, text string, piece string")
    found = token_counts.count_tokens(docs).collect()
    expected = [(k, len((text or "").encode()), n := len(processor.encode(text or "")), n > 4096) for k, text in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_an_empty_table_has_no_counts(spark):
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_a_long_text_is_cut_between_words(monkeypatch):
    whole = [[piece for part in token_counts.pre_tokens(text or "") for piece in part] for text in TEXTS]
    monkeypatch.setattr(token_counts, "LONG_TEXT", 7)
    assert [[piece for part in token_counts.pre_tokens(text or "") for piece in part] for text in TEXTS] == whole
