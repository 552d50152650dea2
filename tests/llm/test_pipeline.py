"""The corpus pipeline as a whole on small made-up tables, odd rows included."""

import random

import corpus_pipeline


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    rng = random.Random(8)
    words = ["".join(rng.choices("aeioumnrstl", k=rng.randint(2, 8))) for _ in range(900)]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    item = text(30)
    docs = [(i, text(rng.randint(40, 300)), "en", f"site{i % 5}.example/a", 0) for i in range(150)]
    docs += [(200, docs[3][1], "en", "site1.example/a", 0),  # a copy
             (201, docs[4][1] + " more", "en", "site1.example/a", 0),  # a near copy
             (202, f"{text(50)} {item} {text(50)}", "en", "site1.example/a", 0),  # a benchmark item
             (203, "", "en", "site1.example/a", 0), (204, None, None, None, None),
             (205, text(60_000), "en", "site2.example/b", 0), docs[7]]  # a long text, a repeated row
    # Toxic documents share insults made up for the test; poor ones are noise without words.
    docs += [(300 + i, f"{text(40)} {'zorkhead blurgface ' * 4}", "en", "site3.example/a", 0)
             for i in range(40)]
    docs += [(400 + i, "#$ 1!! " * rng.randint(5, 40), "en", "junk.example/x", 0) for i in range(40)]
    labels = [(d[0], int(d[0] < 400), int(300 <= d[0] < 400)) for d in docs[:150:2] + docs[-80::2]]
    folder = str(tmp_path)
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")

    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {p.doc_id for p in pieces}
    assert kept >= set(range(150)) | {205}
    assert not kept & ({200, 201, 202} | set(range(300, 340)) | set(range(400, 440)))
    places = {}
    for p in pieces:
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for own in places.values():  # without gaps, and within a sequence
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 2048
