import random

import pytest

from centinela.llm import contamination
from centinela.llm.contamination import contaminated_documents, without_contaminated


def shingles(text, size=5):
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up items of many sizes, hidden whole, in part and edited in documents of many sizes."""
    rng = random.Random(4)
    word = lambda: "w%d" % rng.randrange(3000)
    items = [" ".join(word() for _ in range(n)) for n in (5, 6, 9, 17, 30, 33, 64, 150, 400, 3)]
    items += ["", None, items[4]]
    docs = [None, "", "w1 w2", items[9]]
    for size in (0, 50, 3000, 20000):
        for item in items[:9]:
            words = item.split()
            for own in (words, words[:len(words) * 9 // 10], words[:len(words) // 2],
                        [w if i % 40 else "edited" for i, w in enumerate(words, 1)]):
                filler = [word() for _ in range(size)]
                place = rng.randrange(size + 1)
                docs.append(" ".join([*filler[:place], *own, *filler[place:]]).title())
    return (spark.createDataFrame([(i, t, -1) for i, t in enumerate(docs)],
                                  "doc_id long, text string, item_id int").repartition(4),
            spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))


def expected(docs, items):
    found = set()
    sets = {}
    for r in items.collect():  # an item of three or four words is one shingle
        size = min(5, len((r["text"] or "").split()))
        sets[r["item_id"]] = size, shingles(r["text"], size) if size >= 3 else set()
    for row in docs.collect():
        own = {size: shingles(row["text"], size) for size in (3, 4, 5)}
        found |= {(row["doc_id"], item) for item, (size, s) in sets.items()
                  if s and len(s & own[size]) >= 0.8 * len(s)}
    return found


def test_pairs_match_all_comparisons(tables):
    docs, items = tables
    rows = contaminated_documents(docs, items).collect()
    pairs = [(r["doc_id"], r["item_id"]) for r in rows]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == expected(docs, items)
    assert all(r["containment"] == r["n_shared"] / r["n_item_shingles"] for r in rows)


def test_benchmark_in_several_blocks(tables, monkeypatch):
    docs, items = tables
    monkeypatch.setattr(contamination, "ITEM_BYTES_AT_ONCE", 1000)
    rows = contaminated_documents(docs, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == expected(docs, items)


def test_clean_documents_stay_whole(tables):
    docs, items = tables
    leaks = {doc_id for doc_id, _ in expected(docs, items)}
    kept = without_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert ({r["doc_id"] for r in kept.collect()}
            == {r["doc_id"] for r in docs.collect()} - leaks)


def test_empty_tables(tables):
    docs, items = tables
    assert contaminated_documents(docs, items.where("item_id < 0")).collect() == []
    assert contaminated_documents(docs.where("doc_id < 0"), items).collect() == []
    assert without_contaminated(docs, items.where("item_id < 0")).count() == docs.count()


def test_case_of_accented_letters_does_not_matter(spark):
    item = "La Canción del niño Ángel ya empezó"
    docs = spark.createDataFrame([(1, f"x {item.upper()} y"), (2, item.lower()), (3, "otra cosa")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert sorted(r["doc_id"] for r in contaminated_documents(docs, items).collect()) == [1, 2]
    assert [tuple(r) for r in without_contaminated(docs, items).collect()] == [(3, "otra cosa")]


def test_short_items_match_word_for_word(spark):
    items = spark.createDataFrame([(1, "Three small words"), (2, "two words"), (3, "a b c d"),
                                   (4, "three small words")], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, "here are THREE small words inside"), (2, "three words small"), (3, "three small"),
         (4, "words a b c d"), (5, ""), (6, None), (7, "small words three small words"),
         (8, "a b c")], "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in contaminated_documents(docs, items).collect()}
    assert found == {(1, 1), (1, 4), (4, 3), (7, 1), (7, 4)}
    kept = {r["doc_id"] for r in contamination.without_contaminated(docs, items).collect()}
    assert kept == {2, 3, 5, 6, 8}
