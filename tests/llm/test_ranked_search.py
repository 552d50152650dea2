"""Ranked search against scores of all documents, worked out one by one."""

import math
import random
import re

import pytest

from centinela.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_ranking(docs, searches, k=10):
    def terms(text):
        return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))

    split = [(doc_id, terms(text)) for doc_id, text in docs]
    n = sum(1 for _, own in split if own)
    total = sum(len(own) for _, own in split)
    asked = {}
    for item_id, text in searches:
        asked.setdefault(item_id, set()).update(terms(text))
    rows = []
    for item_id, own_terms in asked.items():
        scores = []
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (
            2 * sum(t in own for _, own in split) + 1))) for t in own_terms}
        for doc_id, own in split:
            if doc_id is not None and own:
                m = 10 + 90 * len(own) * n // total
                score = sum(weight[t] * (10 ** 9 * own.count(t) // (1000 * own.count(t) + 8 * m))
                            for t in own_terms if t in own)
                if score > 0:
                    scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score)
                 for rank, (score, doc_id) in enumerate(sorted(scores)[:k], start=1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("postings", [40, 1 << 20])
def test_ranking_matches_scores_of_all_documents(spark, monkeypatch, postings):
    monkeypatch.setattr(ranked_search, "_BLOCK_POSTINGS", postings)
    monkeypatch.setattr(ranked_search, "_FIRST_STEP", 2)
    # Made-up texts with frequent and rare words, ties, copies, and odd rows.
    rng = random.Random(11)
    words = [f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(9000)] + ["Ñu", "ñu", "a_b"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(300)]
    docs += [(900, docs[0][1]), (901, docs[0][1].upper()), (902, ""), (903, None), (None, "w1 w2"),
             (904, "w1 " * 4000), (0, docs[0][1])]
    searches = [(i, " ".join(rng.choices(words, k=rng.randint(1, 25)))) for i in range(25)]
    searches += [(50, None), (51, "!?"), (52, "absent"), (53, "w1"), (3, "w7 w8"), (None, "w2 w3")]
    found = ranked_search.rank_documents(
        spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, rank int"),
        spark.createDataFrame([(*r, 2) for r in searches], "item_id long, text string, score int"))
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking(docs, searches)


def test_searches_in_several_blocks(spark, monkeypatch):
    docs, searches = [(1, "a b"), (2, "b c c")], [(i, "abc"[i % 3]) for i in range(9)]
    monkeypatch.setattr(ranked_search, "_SEARCH_CHARACTERS", 3)
    found = ranked_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                         spark.createDataFrame(searches, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking(docs, searches)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    searches = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(docs.limit(0), searches).count() == 0
    assert ranked_search.rank_documents(docs, searches.limit(0)).count() == 0
