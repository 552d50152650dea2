import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from centinela.llm.near_duplicates import (band_rows, estimate_similarity, most_odd_places,
                                           near_duplicate_groups, parities, sketch,
                                           without_near_duplicates)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(texts, size, percent):
    """doc_id -> (set size, smallest linked id), by comparing all pairs."""
    sets = {}
    for doc_id, text in texts:
        words = WORDS.findall((text or "").lower())
        sets[doc_id] = {tuple(words[i:i + size])
                        for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    return {doc_id: (len(sets[doc_id]), group[doc_id]) for doc_id in sets}


def edited(words, n, rng):
    words = list(words)
    for place in rng.sample(range(len(words)), n):
        words[place] = f"new{rng.randrange(10 ** 6)}"
    return words


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies of one text, a chain of edits, shared passages and odd rows."""
    rng = random.Random(3)
    word = lambda: "w%d" % rng.randrange(5000)
    base = [word() for _ in range(300)]
    found = [edited(base, n % 14, rng) for n in range(40)]
    chain = [word() for _ in range(200)]
    for _ in range(12):
        found.append(chain)
        chain = edited(chain, 4, rng)
    passage = [word() for _ in range(120)]
    found += [[*passage, *(word() for _ in range(60))] for _ in range(30)]
    found += [[word() for _ in range(80)] for _ in range(30)]
    found = [" ".join(w) for w in found]
    found += [None, "", "  \n", "one", "One", "one two", "one two", found[0].upper(), found[0]]
    rng.shuffle(found)
    return list(enumerate(found, 100))


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_groups_match_all_pairs(spark, texts, size, percent):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts],
                                 "doc_id long, text string, bucket string, component long")
    rows = near_duplicate_groups(docs.repartition(3), size, percent).collect()
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}
    assert len(rows) == len(texts)
    assert found == brute_force(texts, size, percent)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).collect() == []


def test_likelihood_finds_the_similarity():
    rng = np.random.default_rng(1)
    for shared, left, right in ((900, 50, 50), (500, 250, 250), (400, 0, 600), (0, 500, 500)):
        values = rng.integers(0, 2 ** 64, shared + left + right, dtype=np.uint64)
        a = sketch(values[:shared + left])
        b = sketch(np.concatenate([values[:shared], values[shared + left:]]))
        found = estimate_similarity(a[None], b[None], np.array([shared + left]),
                                    np.array([shared + right]))[0]
        assert abs(found - shared / len(values)) < 0.12


def test_sketches_merge_like_their_sets():
    values = np.random.default_rng(2).integers(0, 2 ** 64, 1000, dtype=np.uint64)
    merged = np.maximum(sketch(values[:600]), sketch(values[400:]))
    assert (merged == sketch(values)).all()


def test_bands_meet_at_the_threshold():
    for threshold in (0.5, 0.8, 0.85):
        rows = band_rows(threshold)
        assert (1 - threshold ** rows) ** (320 // rows) <= 1e-5


@pytest.mark.parametrize("size", [1, 20, 300, 3000, 30000])
def test_parities_keep_all_pairs_at_the_threshold(size):
    """Sets exactly as similar as allowed pass; where there is room to tell, less similar ones don't."""
    rng = np.random.default_rng(size)
    for threshold in (0.8, 0.85):
        for similarity, passes in ((threshold, True), (threshold - 0.07, False)):
            for _ in range(20):
                apart = int(2 * size * (1 - similarity) / (1 + similarity))
                values = rng.integers(0, 2 ** 64, size + (apart + 1) // 2, dtype=np.uint64)
                a, b = values[:size], values[apart // 2:]
                odd = np.bitwise_count(parities(a) ^ parities(b)).sum()
                within = odd <= most_odd_places(np.array([len(a) + len(b)]), threshold)[0]
                shared = len(a) + len(b) - len(values)
                if shared >= threshold * len(values):
                    assert within
                elif not passes and 300 <= size <= 3000:
                    assert not within


def test_one_row_stays_of_repeated_and_unnamed_copies(spark):
    text = "one two three four five six seven"
    other = "other words that nobody else has written"
    rows = [(5, text), (5, text), (9, text), (None, text), (5, other), (None, "a b c d e f"),
            (None, "a b c d e f"), (7, ""), (7, ""), (8, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("x"))
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert (sorted(((r["doc_id"], r["text"]) for r in left.collect()), key=str)
            == sorted([(5, text), (5, other), (None, "a b c d e f"), (7, ""), (8, None),
                       (None, "")], key=str))
