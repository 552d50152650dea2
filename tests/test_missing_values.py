"""Rows with missing values, written out by hand with what each job must make of them."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from centinela.functions import expressions as X
from centinela.operators import models as M
from centinela.operators.graph import connected_components
from centinela.plans import jobs
from centinela.plans import reports as R
from centinela.schemas import SOURCES


def test_rows_without_a_score_have_their_own_band(spark):
    fact = spark.createDataFrame([(None, 1), (None, 0), (1.0, 1), (0.05, 0), (0.0, 0)],
                                 "anomaly_score double, es_fraude int")
    rows = R.score_band_fraud_rate(SimpleNamespace(fact_transacciones=fact)).collect()
    assert {(r["banda"], r["transacciones"], r["fraudes"]) for r in rows} == {
        (None, 2, 1), (9, 1, 1), (0, 2, 0)}


def test_a_missing_mean_is_written_as_nan(spark):
    rows = spark.createDataFrame([(None,), (0.25,)], "x double").select(X.format_score("x"))
    assert [r[0] for r in rows.collect()] == ["nan", "0.2500"]


def test_rows_without_the_key_keep_the_prior_rate(spark):
    rows = spark.createDataFrame([(1, 1.0), (1, 0.0), (None, 1.0), (None, 0.0)],
                                 "customer_id long, label double")
    stats = M._rate_encoding(rows, "customer_id", "rate")
    found = M._encoded(rows, stats, "customer_id", "rate", 0.5, 10.0, True).collect()
    assert {r["rate"] for r in found if r["customer_id"] is None} == {0.5}
    assert {(r["label"], round(r["rate"], 9)) for r in found if r["customer_id"]} == {
        (1.0, round(5 / 11, 9)), (0.0, round(6 / 11, 9))}


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(3000).select((F.col("id") + 1).alias("a"), F.col("id").alias("b"))
    rows = connected_components(edges.union(spark.sql("SELECT 9001L, 9000L"))).groupBy(
        "component").count().collect()
    assert {tuple(r) for r in rows} == {(0, 3001), (9000, 2)}


@pytest.fixture(scope="module")
def split_folder(spark, sf_odd, tmp_path_factory):
    """The extracts with the records as a folder of several parts, as a cluster writes them."""
    folder = tmp_path_factory.mktemp("extracts")
    for stem, _ in SOURCES.values():
        if stem != SOURCES["records"][0]:
            os.symlink(f"{sf_odd}/{stem}.parquet", folder / f"{stem}.parquet")
    spark.read.parquet(f"{sf_odd}/transaction_records.parquet").repartition(3).write.parquet(
        str(folder / "transaction_records.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", [jobs.streaming_category_fraud_rate,
                                 jobs.streaming_hourly_fraud_counts])
def test_streams_read_folders_and_single_files_alike(spark, sf_odd, split_folder, job):
    single = sorted(map(str, job(spark, sf_odd).collect()))
    assert single and single == sorted(map(str, job(spark, split_folder).collect()))
