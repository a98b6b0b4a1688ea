"""Ranked search against scores computed for every document."""

import math
import random
import re

import pytest

from snapwire.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, best):
    words = [(k, terms(text)) for k, text in docs if k is not None]
    documents, total = sum(bool(w) for _, w in words), sum(len(w) for _, w in words)
    wanted = {}
    for item, text in items:
        if item is not None:
            wanted.setdefault(item, set()).update(terms(text))
    out = []
    for item, own in wanted.items():
        weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * sum(t in w for _, w in words) + 1))) for t in own}
        scored = []
        for k, w in words:
            m = 50 + 50 * len(w) * documents // max(1, total)
            scored.append((-sum(weight[t] * (10**9 * w.count(t) // (1000 * w.count(t) + 20 * m)) for t in own if t in w), k))
        out += [(item, rank, k, -score) for rank, (score, k) in enumerate(sorted(s for s in scored if s[0] < 0)[:best], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def tables():
    """Made-up documents of frequent and rare words, with copies, odd texts and ties."""
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)] + ["É", "ß9", "日本", "x_y", "A-b"]
    weights = [1 / (k + 1) for k in range(len(words))]
    docs = [(k, " ".join(rng.choices(words, weights, k=rng.randint(1, 80)))) for k in range(900)]
    docs += [(1000 + k, docs[k % 7][1]) for k in range(80)] + [(2000, None), (2001, ""), (2002, "... --"), (5, "w1 w1"), (None, "w2"), (2003, "w3 " * 5000)]
    items = [(k, " ".join(rng.choices(words, weights, k=12))) for k in range(30)]
    return docs, items + [(40, None), (41, "unknown"), (None, "w1"), (3, "W399 w398"), (42, "w0"), (43, docs[3][1].upper())]


@pytest.mark.parametrize("segment, short, window", [(2_000_000, 32, 2048), (3000, 4, 64), (3000, 10**6, 100), (2000, 0, 128)])
def test_the_best_documents_are_those_of_brute_force(spark, tables, segment, short, window, monkeypatch):
    queries = ranked_search.Queries([x for x in tables[1] if x[0] is not None])
    monkeypatch.setattr(ranked_search, "SHORT", short)
    monkeypatch.setattr(ranked_search, "WINDOW", window)
    docs = [x for x in tables[0] if x[0] is not None]
    postings = [queries.postings(ranked_search.pa.array([text for _, text in docs[a:a + segment // 20]], ranked_search.pa.string()))
                for a in range(0, len(docs), segment // 20)]
    found_in = sum(ranked_search.np.bincount(p[0], minlength=len(queries.terms)) for p in postings)
    ranking = ranked_search.Ranking(queries, found_in, sum(int((p[3] > 0).sum()) for p in postings), sum(int(p[3].sum()) for p in postings), 20)
    for k, (term, doc, tf, lengths) in enumerate(postings):
        ids = ranked_search.np.array([x[0] for x in docs[k * (segment // 20):(k + 1) * (segment // 20)]])
        ranking.add(ids, lengths, term, doc, tf)
    found = [(item, rank, int(k), int(score)) for item, (scores, ids) in zip(queries.ids, ranking.found)
             for rank, (score, k) in enumerate(zip(scores, ids), 1)]
    assert sorted(found) == brute_force(*tables, 20)


@pytest.mark.parametrize("chars", [10_000_000, 500])
def test_tables_are_ranked_as_a_whole(spark, tables, chars, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_CHARS", chars)
    docs = spark.createDataFrame([(*x, 1) for x in tables[0]], "doc_id long, text string, score int").repartition(5)
    items = spark.createDataFrame([(*x, 1) for x in tables[1]], "item_id long, text string, rank int")
    assert sorted(map(tuple, ranked_search.rank_documents(docs, items).collect())) == brute_force(*tables, 50)


def test_empty_tables_give_no_ranks(spark, tables):
    docs = spark.createDataFrame(tables[0], "doc_id long, text string")
    items = spark.createDataFrame(tables[1], "item_id long, text string")
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0
