"""Streams stopped between arrivals and restarted from their checkpoints end complete."""

from __future__ import annotations

import shutil
import tempfile

from pyspark.sql import functions as F

from centinela.operators.histories import sessions
from centinela.operators.staging import BASE_ONLY, stage_fact
from centinela.sources.extracts import read_source_extracts
from centinela.streaming import pipelines as SP
from tests.compare import compare_rows


def test_restart_neither_loses_nor_repeats_rows(spark, sf_odd):
    src = read_source_extracts(spark, sf_odd)
    sides = {k: v for k, v in src.items() if k != "records"}
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    arrivals = src["records"].withColumn("_part", F.pmod(F.col("transactionid"), F.lit(4)))
    # The records arrive in four files; the stream is stopped after the first two.
    for part in range(4):
        arrivals.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(
            f"{work}/staging/part{part}")
    for part in range(2):
        shutil.copytree(f"{work}/staging/part{part}", f"{work}/in/part{part}")

    def run():
        stream = SP.record_stream(spark, f"{work}/in/*")
        SP.enrich_to_table(stream, sides, f"{work}/out", f"{work}/ck-enrich")
        SP.run_aggregate(SP.category_counts(SP.enrich(stream, sides)),
                         f"{work}/cat", f"{work}/ck-cat")

    run()
    run()  # a restart with nothing new adds nothing
    for part in range(2, 4):
        shutil.copytree(f"{work}/staging/part{part}", f"{work}/in/part{part}")
    run()

    want = stage_fact(src, BASE_ONLY)
    got = spark.read.parquet(f"{work}/out")
    assert not compare_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    totals = SP.category_rates(spark, f"{work}/cat").select(
        "categoria", "transacciones", "fraudes")
    batch = want.groupBy("categoria").agg(F.count(F.lit(1)), F.count_if(F.col("es_fraude") == 1))
    assert not compare_rows([tuple(r) for r in totals.collect()],
                            [tuple(r) for r in batch.collect()])


def test_late_purchases_and_a_restart_give_the_alerts_of_the_whole(spark, sf_small):
    src = read_source_extracts(spark, sf_small)
    # Made-up purchases: at 12:58 and 13:08 in two merchants, exactly ten minutes apart, and a
    # later arrival at 13:02 between them, which takes over as the previous purchase.
    made_up = spark.sql("""
        SELECT id, timestamp_ntz'2024-03-31 12:58:00' + make_dt_interval(0, 0, m, 0) AS timestamp, s
        FROM VALUES (-91L, 0, 1L), (-93L, 10, 2L), (-92L, 4, 2L) AS x(id, m, s)""").toDF(
        "transactionid", "timestamp", "merchantid")
    records = src["records"].select("transactionid", "customerid").unionByName(
        made_up.selectExpr("transactionid", "-5L AS customerid"))
    metadata = src["metadata"].select(*made_up.columns)
    middle = metadata.selectExpr("percentile(transactionid, 0.5)").first()[0]
    first = F.col("transactionid") <= middle
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def arrive_and_run(part, rows):
        rows.coalesce(1).write.parquet(f"{work}/in/part{part}")
        stream = SP.record_stream(spark, f"{work}/in/*", source="metadata")
        SP.run_aggregate(SP.velocity_groups(stream, records),
                         f"{work}/out", f"{work}/checkpoint")
        return SP.raised_alerts(spark, f"{work}/out")

    arrive_and_run(1, metadata.where(first))
    raised = arrive_and_run(2, metadata.where(~first).unionByName(
        made_up.where("transactionid <> -92")))
    assert [r["minutos"] for r in raised.where("customer_id = -5").collect()] == [10.0]
    raised = arrive_and_run(3, made_up.where("transactionid = -92"))
    assert [tuple(r)[0::5] for r in raised.where("customer_id = -5").collect()] == [(-92, 4.0)]

    rows = (metadata.unionByName(made_up).join(records, "transactionid").distinct()
            .where("customerid IS NOT NULL AND merchantid IS NOT NULL AND timestamp IS NOT NULL"))
    want, last = [], {}
    for r in sorted(rows.collect(), key=lambda r: (r["timestamp"], r["transactionid"])):
        before = last.get(r["customerid"])
        minutes = before and (r["timestamp"] - before["timestamp"]).total_seconds() / 60
        if before and minutes <= 10 and before["merchantid"] != r["merchantid"]:
            want.append((r["transactionid"], r["customerid"], r["timestamp"], r["merchantid"],
                         before["merchantid"], minutes))
        last[r["customerid"]] = r
    assert len(want) > 1
    assert not compare_rows([tuple(r) for r in raised.collect()], want)


def test_late_purchases_join_sessions_and_rewrite_only_their_hours(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up purchases of two customers; the last one arrives late and closes a pause.
    rows = spark.sql("""
        SELECT id AS transactionid, timestamp_ntz'2024-03-01 10:00:00' + make_dt_interval(0, 0, m)
            AS timestamp, 7L AS merchantid, who
        FROM VALUES (1L, 0, 1L), (2L, 25, 1L), (3L, 75, 1L), (4L, 10, 2L), (5L, 300, 2L), (6L, 50, 1L)
            AS x(id, m, who)""")
    purchases = rows.selectExpr("transactionid", "who AS customerid", "2D AS transactionamount")

    def arrive_and_run(part, ids):
        rows.where(F.col("transactionid").isin(ids)).drop("who").coalesce(1).write.parquet(
            f"{work}/in/part{part}")
        stream = SP.record_stream(spark, f"{work}/in/*", source="metadata")
        SP.run_aggregate(SP.purchase_groups(stream, purchases), f"{work}/out", f"{work}/checkpoint")
        found = sessions(SP.arrived_purchases(spark, f"{work}/out")).collect()
        return sorted((r.customer_id, r.compras, r.gasto) for r in found)

    assert arrive_and_run(1, [1, 2, 3, 4, 5]) == [(1, 1, 2.0), (1, 2, 4.0), (2, 1, 2.0), (2, 1, 2.0)]
    assert arrive_and_run(2, [6]) == [(1, 4, 8.0), (2, 1, 2.0), (2, 1, 2.0)]
    written = spark.read.parquet(f"{work}/out").groupBy("v").count().orderBy("v").collect()
    assert [r["count"] for r in written] == [4, 1]
