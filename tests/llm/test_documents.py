"""Operators on documents against brute-force versions, on small rows with odd ones among them."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from snapwire.llm import (byte_bpe, components, decontaminate, language_id, maxent_lm, near_dedup, passage_dedup,
                          perplexity, personal_data, words)

SYLLABLES = {"en": "the ing and er tion of st wh".split(), "de": "sch ung keit ein der ver ö ich".split()}


def prose(seed: int, words: int, lang: str = "en") -> list[str]:
    """Made-up words of one language."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, a shared passage, a benchmark item, and odd rows."""
    texts = {k: prose(k, 120, "de" if k % 3 == 0 else "en") for k in range(1, 31)}
    texts[31] = texts[1][:]
    texts[32] = texts[2][:60] + ["changed"] + texts[2][61:]
    texts[33] = texts[4][:50] + prose(900, 60) + texts[4][50:]
    texts[34] = texts[5][:20] + prose(900, 60) + texts[5][20:]
    texts[35] = texts[7][:30] + prose(901, 30) + texts[7][30:]
    made = [(k, " ".join(w), "de" if k % 3 == 0 and k < 31 else "en") for k, w in texts.items()]
    return [*made, (40, None, "en"), (41, "", None), (42, "one two", "en"), (43, "one two", "de"), (44, "x " * 3000, "en"),
            (45, "12 34 !", "en"), (46, "é" * 9000, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # an extra column whose name some operators use too
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("own"))


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_near_duplicates_match_brute_force(rows, docs, empty):
    def runs(text):
        words = (text or "").lower().split()
        return {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())

    sets = {k: runs(text) for k, text, _ in rows}
    expected = {k: min(j for j in sets if j == k or 100 * len(sets[k] & sets[j]) >= 80 * max(1, len(sets[k] | sets[j]))) for k in sets}
    found = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    assert {k: r.component_id for k, r in found.items()} == expected
    assert {k: r.n_shingles for k, r in found.items()} == {k: len(s) for k, s in sets.items()}
    assert found[31].kept is False and found[1].kept is True
    assert near_dedup.near_duplicates(empty).count() == 0


def test_large_group_of_near_copies_is_one_component(spark):
    base = prose(5, 300)
    variants = [(k, " ".join(base[:k] + [f"other{k}"] + base[k + 1:])) for k in range(250)]
    found = near_dedup.near_duplicates(spark.createDataFrame(variants, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


@pytest.mark.parametrize("node, pairs", [(near_dedup.NODE, 1500), (100, 150)])
def test_pairs_of_one_template_are_all_found(spark, monkeypatch, node, pairs):
    monkeypatch.setattr(near_dedup, "NODE", node)
    # made-up documents that share two thirds of their words with all others, and more with one of them
    template, texts = prose(6, 200), []
    for k in range(pairs):
        own = template + prose(5000 + k, 60)
        texts += [own, own[:-8] + prose(9000 + k, 8)]
    found = near_dedup.near_duplicates(spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {k: k - k % 2 for k in range(2 * pairs)}


def test_components_of_a_path_a_star_and_a_loop(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 160)] + [(200, 200), (None, 3)]
    found = {r.id: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 160), 100), 200: 200}


def test_passages_shared_by_two_documents(docs, empty):
    found = {r.doc_id: r for r in passage_dedup.repeated_passages(docs).collect()}
    assert {1, 31, 2, 32, 33, 34} <= set(found) and not {8, 10, 40, 41, 42} & set(found)
    assert found[34].removable and not found[1].removable
    assert passage_dedup.repeated_passages(empty).count() == 0


def test_passage_whose_parts_stand_in_earlier_documents(spark):
    # made-up texts: the first ones have parts of the passage, too short to count, and the last two all of it
    passage = prose(902, 60)
    texts = [prose(k, 40) + passage[k:k + 30] + prose(50 + k, 40) for k in range(0, 31, 2)]
    texts += [prose(k, 40) + passage + prose(50 + k, 40) for k in (100, 101)]
    found = passage_dedup.repeated_passages(spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string"))
    assert {r.doc_id: (r.cluster_id, bool(r.removable)) for r in found.collect()} == {16: (16, False), 17: (16, True)}


def test_benchmark_items_are_found_where_they_are(spark, docs, empty):
    items = spark.createDataFrame([(k, " ".join(prose(900 + k, 24)), " ".join(prose(900 + k, 30)[24:])) for k in range(1, 40)]
                                  + [(99, None, None)], "item_id long, question string, answer string")
    assert [(r.doc_id, r.item_id) for r in decontaminate.benchmark_leaks(docs, items).collect()] == [(35, 1)]
    assert decontaminate.benchmark_leaks(empty, items).count() == 0
    assert decontaminate.benchmark_leaks(docs, items.limit(0)).count() == 0


def test_wand_finds_every_item_over_the_threshold():
    index = decontaminate.ItemIndex([(k, " ".join(prose(k, 25)), "") for k in range(60)])
    for seed in range(60):
        words = prose(seed, 25)[:random.Random(seed).randint(5, 25)] + prose(seed + 1, 20)
        hashes = decontaminate.word_hashes(decontaminate.pa.array([" ".join(words)]))[0]
        scores = np.zeros(60)
        for term, (items, weights) in zip(index.terms, index.postings):
            if term in hashes:
                scores[items] += weights
        assert [k for k, _ in index.search(hashes)] == np.flatnonzero(scores >= decontaminate.THRESHOLD).tolist()


def test_probabilities_after_a_context_sum_to_one(spark):
    rng = np.random.default_rng(0)
    codes = np.unique(rng.integers(0, 8, (5000, perplexity.ORDER)) @ 256 ** np.arange(perplexity.ORDER))
    counts = dict(zip(codes.tolist(), rng.integers(1, 9, len(codes)).tolist()))
    contexts = (int(codes[0]) >> 8, 5)
    after = {(context << 8) + k: 0 for context in contexts for k in range(256)}
    rows = [("en", code, n) for code, n in (after | counts).items()]
    found = perplexity.gram_probabilities(spark.createDataFrame(rows, "lang string, gram long, n long")).collect()
    assert len(found) == len(rows)
    for context in contexts:
        assert sum(r.p for r in found if r.gram >> 8 == context) == pytest.approx(1, abs=1e-5)


def test_every_run_of_bytes_is_counted(spark):
    texts = [("en", "Room 12, 13 Öl"), ("en", "Room 13, 12 Öl"), ("de", "Öl"), (None, "Öl"), (None, None)]
    expected = Counter()
    for lang, text in texts:
        data = b"\xff" * 5 + (text or "").encode() + b"\xfe"
        expected.update((lang, int.from_bytes(data[k:k + 6])) for k in range(len(data) - 5))
    counts = perplexity.count_grams(spark.createDataFrame(texts, "lang string, text string"))
    assert {(r.lang, r.gram): r.n for r in counts.collect()} == expected


def test_probabilities_shuffle_every_length_once(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = perplexity.gram_probabilities(spark.createDataFrame([("en", 5, 1)], "lang string, gram long, n long"))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # besides the n-grams of each length, their discounts: a row for each language
    assert plan.count("Exchange hashpartitioning") == 2 * perplexity.ORDER


def test_rare_runs_of_bytes_count_as_frequent_ones_do(docs, monkeypatch):
    grams = perplexity.fit_grams(docs)

    def figures():
        return {r.doc_id: r.log_perplexity for r in perplexity.quality_figures(docs, grams).collect()}

    expected = figures()
    for head in (0, 300):
        monkeypatch.setattr(perplexity, "HEAD", head)
        assert figures() == {k: x and pytest.approx(x, rel=1e-6) for k, x in expected.items()}


def test_quality_figures_and_verdicts(docs, empty):
    found = {r.doc_id: r for r in perplexity.quality_rules(docs).collect()}
    assert found[1].kept and found[1].n_words == 120 and found[1].n_repeat_words == 0
    assert found[40].base_failed and found[42].base_failed
    assert found[44].n_repeat_words == 3000 and not found[44].kept
    assert perplexity.quality_rules(empty).count() == 0


def test_language_of_held_out_documents(docs, empty):
    model = language_id.train_language_model(docs.where("doc_id <= 20"))
    found = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    assert [found[k].lang_pred for k in range(21, 31)] == ["de" if k % 3 == 0 else "en" for k in range(21, 31)]
    assert {found[k].lang_pred for k in (40, 41, 45)} == {"und"} and 0 <= found[1].score <= 1
    assert language_id.train_language_model(empty) is None
    assert {r.lang_pred for r in language_id.identify_languages(docs, None).collect()} == {"und"}


def test_language_model_beats_its_baseline(docs):
    counts = maxent_lm.count_tokens(docs.where("doc_id < 28"))
    model = maxent_lm.train_classes(counts.where("context").select("key", "n"))
    found = maxent_lm.score_texts(docs.select("doc_id", "text"), counts.where("not context").select("key", "n"), model).collect()
    assert len(found) == docs.count() and {r.n_tokens for r in found if r.doc_id in (40, 41)} == {1}
    assert sum(r.score - r.base_score for r in found) > 0


def test_personal_data(spark, empty):
    # made-up addresses and numbers
    texts = ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8 999.1.1.1", "é +1 (843) 555-4223, 4111 1111 1111 1111", None, "", "4111 1111 1111 1112"]
    texts += [f"so my phone is +4930123{k:04d} and later my phone is 555{k:04d}9" for k in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    patterns = personal_data.learn_patterns(docs)
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, patterns).collect()}
    kinds = lambda k, name="base": [(x["kind"], x["start"], x["end"]) for x in found[k][name]]
    assert kinds(0) == [("email", 0, 5), ("email", 5, 11)] and kinds(1) == [("ip", 0, 7), ("ip", 8, 15)]
    assert kinds(2) == [("phone", 2, 19), ("card", 21, 40)] and kinds(3) == kinds(4) == kinds(5) == []
    assert [r.pattern for r in patterns.collect()] == ["phone is"] and [k for k, _, _ in kinds(6, "found")] == ["phone", "identifier"]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[2] == "é [PHONE], [CARD]" and masked[3] is None and masked[5] == texts[5]
    assert personal_data.mask_personal_data(empty).count() == 0


def test_identifiers_found_bring_further_patterns(spark):
    # made-up numbers: those of phones are also written behind a badge, where no number has a form of its own
    texts = [f"my phone is +4930123{k:04d} or my phone is 555{k:04d}9" for k in range(20)]
    texts += [f"the badge no 555{k:04d}9 opens" for k in range(20)] + ["the badge no 99887766 opens", "all of 12345678 rows"]
    docs = spark.createDataFrame([(k, text, "own", k) for k, text in enumerate(texts)], "doc_id long, text string, found string, row long")
    assert {r.pattern for r in personal_data.learn_patterns(docs).collect()} == {"phone is", "badge no"}
    masked = {r.doc_id: r for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[40].text == "the badge no [IDENTIFIER] opens" and masked[41].text == texts[41]
    # a caller's columns keep their values
    assert all(r.found == "own" and r.row == k for k, r in masked.items())


def test_word_pairs_are_counted_before_they_meet_the_patterns(spark):
    docs = spark.createDataFrame([("the phone is on and the Phone is off",)] * 50 + [(None,), ("phone",)], "text string")
    found = personal_data._occurrences(docs, spark.createDataFrame([("phone is",), ("not there",)], "pattern string"))
    assert [tuple(r) for r in found.collect()] == [("phone is", 100)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")


def test_hashing_long_texts_holds_no_memory_afterwards():
    tracemalloc.start()
    try:
        assert len(words.word_hashes(pa.array(["word " * 700_000]))[0]) == 700_000
        assert tracemalloc.get_traced_memory()[0] < 1_000_000
    finally:
        tracemalloc.stop()


def test_encoding_equals_the_reference_library_and_decodes(docs, rows):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    whole = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {k: text or "" for k, text, _ in rows}
    found = byte_bpe.encode_and_decode(docs).collect()
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(docs)).collect() == found and len(found) == len(rows)
    for r in found:
        assert r.ids == whole.encode_ordinary(texts[r.doc_id])
        assert hashlib.sha256(r.decoded).digest() == hashlib.sha256(texts[r.doc_id].encode()).digest()


def test_appended_and_edited_pieces_reuse_their_prefix():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        encoder = byte_bpe.BytePairEncoder(byte_bpe.read_ranks(file.read()))
    known = encoder.last_tokens(b"internation")
    assert encoder.last_tokens(b"internationalised", known) == encoder.last_tokens(b"internationalised")
    assert encoder.last_tokens(b"internot", known[:6]) == encoder.last_tokens(b"internot")
