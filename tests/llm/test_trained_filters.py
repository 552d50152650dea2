"""Toxicity, quality, language and licences on small made-up tables with odd rows."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from centinela.llm import language, licenses, quality, toxicity

WORDS = {"en": "the house of green water and this long road with many small trees",
         "es": "los niños comen el pan mientras las madres leen aquellos libros viejos"}


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: toxic ones hold insults, bad ones shout, and both languages have both."""
    rng = random.Random(8)
    rows = []
    for i in range(600):
        lang = "en" if i % 3 else "es"
        words = [rng.choice(WORDS[lang].split()) for _ in range(60)]
        toxic, bad = i % 5 == 0, i % 7 == 0
        if toxic:
            words[10:10] = ["blockhead,", "you", "Dunderheads"]
        text = " ".join(words).upper().replace(" ", "!! ") if bad else " ".join(words)
        rows.append((i, text, lang, f"site{i % 4}/a", toxic, not bad))
    rows += [(1000, None, "en", None, None, None), (1001, "", None, "", None, None),
             (1002, "123 !!", "en", "site0", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                       "toxic_row boolean, good_row boolean").withColumn(
        "host", F.lit("clash")).cache()


@pytest.fixture(scope="module")
def labels(docs):
    return docs.select("doc_id", F.col("toxic_row").cast("int").alias("toxic"),
                       F.col("good_row").cast("int").alias("quality"))


def test_toxic_documents_score_high(docs, labels):
    model = toxicity.fit_toxicity(docs, labels.where("doc_id % 2 = 0"))
    rows = docs.select("doc_id", "toxic_row", toxicity.toxicity_score(model, F.col("text"))
                       .alias("score"),
                       toxicity.toxic_passages(model, F.col("text")).alias("found")).collect()
    for row in rows:
        assert (row["score"] >= toxicity.REJECT_FROM) == bool(row["toxic_row"])
        if row["toxic_row"]:
            assert any(p["first_word"] <= 12 and p["last_word"] >= 10 for p in row["found"])


def test_without_labels_all_texts_score_alike(docs, labels):
    model = toxicity.fit_toxicity(docs, labels.where("doc_id < 0"))
    assert docs.select(toxicity.toxicity_score(model, F.col("text"))).distinct().count() == 1


@given(st.lists(st.sampled_from([3.0, 1.0, -1.0]), max_size=14))
def test_best_passage_is_the_best_run_of_words(gains):
    stems = np.array([1, 3], dtype=np.uint64)
    model = toxicity.ToxicityModel(stems, np.array([1.0, 3.0]), -1.0, np.zeros(3))
    words = np.array([g if g > 0 else 2 for g in gains]).astype(np.uint64)
    sums = [sum(gains[a:b]) for a in range(len(gains)) for b in range(a + 1, len(gains) + 1)]
    found = model.passages(words)
    assert max((s for *_, s in found), default=0.0) == max([0.0, *sums])
    assert all(sum(gains[a:b + 1]) == pytest.approx(s) for a, b, s in found)
    assert all(b < a for (_, b, _), (a, _, _) in zip(found, found[1:]))


def test_quality_keeps_good_documents(docs, labels):
    rows = quality.judge_documents(docs, labels).collect()
    kept = {r["doc_id"]: r["kept"] for r in rows}
    assert len(rows) == docs.count()
    for row in docs.where("good_row is not null").collect():
        assert kept[row["doc_id"]] == row["good_row"]
    left = quality.without_low_quality(docs, labels)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {i for i, k in kept.items() if k}


def test_languages(docs):
    model = language.fit_languages(docs.where("doc_id % 2 = 0"))
    rows = docs.select("doc_id", "lang", language.predict_language(model, F.col("text"))
                       .alias("found")).collect()
    for row in rows:
        expected = row["lang"] if row["doc_id"] < 1000 else language.UNDETERMINED
        assert row["found"]["lang"] == expected
        assert 0 <= row["found"]["score"] <= 1
    untrained = language.fit_languages(docs.where("doc_id < 0"))
    found = docs.select(language.predict_language(untrained, F.col("text"))["lang"]).distinct()
    assert [r[0] for r in found.collect()] == [language.UNDETERMINED]
    assert language.trigram_counts(pa.array(["", None], type=pa.string())).sum() == 0


def test_licences(spark):
    texts = {
        1: "Released under the MIT License. The mit-license, again.",
        2: "Licensed under the GNU General Public License, version 3.",
        3: "Apache licenses; permit license; MIT Licenseé", 4: None, 5: "", 6: " ... ",
        7: "SPDX-License-Identifier: BSD-3-Clause", 8: "under the Apache License, Version 2.0."}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()],
                                 "doc_id long, text string, label string")
    found = {r["doc_id"]: r for r in licenses.license_summary(docs).collect()}
    base = {i: (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"])
            for i, r in found.items()}
    assert base == {1: (9, 2, 3, 6, "mit"), 2: (9, 1, 4, 4, "gpl"), 3: (6, 0, None, None, ""),
                    4: (0, 0, None, None, ""), 5: (0, 0, None, None, ""),
                    6: (0, 0, None, None, ""), 7: (6, 0, None, None, ""),
                    8: (7, 1, 2, 2, "apache")}
    assert found[2]["labels"] == "gpl,gpl-3.0"
    assert found[7]["labels"] == "bsd-3-clause"
    assert licenses.license_summary(docs.where("doc_id < 0")).collect() == []


def labels_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["labels"] for r in licenses.license_summary(docs).collect()}
    return [found[i] for i in range(len(texts))]


def test_every_way_to_name_a_licence_is_found(spark):
    openings = [f"{verb} under the terms of the" for verb in (
        "licensed", "relicensed", "released", "distributed", "published", "available", "provided")]
    openings += ["SPDX-License-Identifier:", "subject to the", "governed by the", "covered by the",
                 "see the"]
    texts = [f"This file: {opening} Apache 2.0." for opening in openings]
    texts.append("An Apache 2.0 licence")
    assert labels_of(spark, texts) == ["apache-2.0"] * len(texts)
    assert labels_of(spark, [
        "Distributed under the terms of BSD 3-Clause", "Available under CC BY-SA 4.0",
        "Covered by the GPL v3", "See the Boost 1.0", "see the PostgreSQL manual",
        "see the boost in sales"]) == ["bsd-3-clause", "cc-by-sa", "gpl-3.0", "bsl-1.0", "", ""]


def test_short_names_with_and_without_versions(spark):
    labels = {
        "Licensed under the GPL": "gpl", "GNU GPL license": "gpl",
        "Released under GPLv2": "gpl-2.0", "See the GPL version 3.": "gpl-3.0",
        "Licensed under the AGPL": "agpl",
        "Released under the LGPL": "lgpl", "Licensed under the LGPL v2": "lgpl-2.0",
        "Licensed under the LGPL v2.1": "lgpl-2.1", "SPDX-License-Identifier: LGPL-3.0": "lgpl-3.0",
        "MPL license": "mpl", "Covered by the MPL 1.1": "mpl-1.1",
        "Licensed under MPL 2.0": "mpl-2.0",
        "Licensed under the Mozilla Public License": "mpl", "Released under the EPL": "epl",
        "Licensed under EPL-1.0": "epl-1.0", "Provided under the EPL v2.0": "epl-2.0",
        "Subject to the Eclipse Public License": "epl", "See the EPL results": ""}
    assert labels_of(spark, list(labels)) == list(labels.values())
