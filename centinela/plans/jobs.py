"""Runnable jobs: each takes a session and the folder holding the ten extracts.

Reports run over a published warehouse. ``warehouse_for`` loads the extracts
once per session into a folder below the session's checkpoint folder and
reuses that published version for later reports until an extract changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centinela.operators import approx as A
from centinela.operators import dense_groups as DG
from centinela.operators import dimensions as D
from centinela.operators import estimates as ES
from centinela.operators import graph as G
from centinela.operators import histories as H
from centinela.operators import models as M
from centinela.operators import ordering as O
from centinela.operators import profiling as P
from centinela.operators import quality as Q
from centinela.operators import staging as ST
from centinela.plans import analytical_statements as AS
from centinela.plans import prevention as PV
from centinela.plans import reconciliation as RC
from centinela.plans import reports as R
from centinela.plans import warehouse as W
from centinela.schemas import SOURCES
from centinela.session import scratch_path
from centinela.sources import catalog
from centinela.sources import extracts as E
from centinela.sources import warehouse_store as store
from centinela.streaming import pipelines as SP

_LOADED: dict[tuple[str, str, int], store.Warehouse] = {}


def warehouse_for(spark: SparkSession, source_dir: str) -> store.Warehouse:
    """The warehouse loaded from the extracts as they are now (loaded on first use)."""
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"),
           E.files_fingerprint(spark, source_dir))
    if key not in _LOADED:
        root = scratch_path(spark, "warehouse")
        W.run_fraud_warehouse_load(spark, source_dir, root)
        _LOADED[key] = store.read_version(spark, root)
    return _LOADED[key]


def sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return E.read_source_extracts(spark, source_dir)


# ----------------------------------------------------------------------------- intake


def read_source_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read from each of the ten extracts, bound by name with explicit schemas."""
    return E.extract_row_counts(sources(spark, source_dir))


def conform_source_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """The records extract with its columns renamed to warehouse names."""
    return E.conform_source_names(
        spark.read.parquet(E.source_path(source_dir, "records")))


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.source_profile(sources(spark, source_dir))


def duplicate_source_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.duplicate_source_keys(sources(spark, source_dir))


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.orphan_references(sources(spark, source_dir))


def category_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.category_spelling_variants(sources(spark, source_dir)["category"])


# ----------------------------------------------------------------------------- staging


def assemble_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return ST.assemble_transactions(sources(spark, source_dir))


def augment_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    src = sources(spark, source_dir)
    aug = ST.Augmentation()
    ST.check_stride(src["records"], aug)
    return ST.augment_transactions(ST.assemble_transactions(src), aug)


def card_fingerprint(spark: SparkSession, source_dir: str) -> DataFrame:
    return ST.card_fingerprints(sources(spark, source_dir))


def stage_fact_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    src = sources(spark, source_dir)
    aug = ST.Augmentation()
    ST.check_stride(src["records"], aug)
    return ST.stage_fact(src, aug)


def conform_warehouse_types(spark: SparkSession, source_dir: str) -> DataFrame:
    return ST.conform_warehouse_types(stage_fact_transactions(spark, source_dir))


def assign_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense keys 1..n over the customer extract in customer id order."""
    customers = sources(spark, source_dir)["customer"]
    keyed = O.assign_surrogate_keys(customers, ["customerid"], "clave")
    return keyed.select("customerid", "clave")


def build_customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.build_customer_dimension(sources(spark, source_dir))


def build_merchant_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.build_merchant_dimension(sources(spark, source_dir))


def build_time_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.build_time_dimension(sources(spark, source_dir))


# ----------------------------------------------------------------------------- loading


def run_fraud_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads a fresh warehouse folder and returns the row count of each output."""
    return W.run_fraud_warehouse_load(spark, source_dir, scratch_path(spark, "warehouse"))


def load_warehouse_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads the extracts as they are now, whatever earlier reports loaded, and reads the fact."""
    root = scratch_path(spark, "warehouse")
    W.run_fraud_warehouse_load(spark, source_dir, root)
    return W.loaded_rows(store.read_version(spark, root))


def create_warehouse_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads the extracts, names the four tables for SQL, runs the three analytical statements on
    these names and describes the tables' columns."""
    root = scratch_path(spark, "warehouse")
    W.run_fraud_warehouse_load(spark, source_dir, root)
    catalog.register_tables(spark, root)
    for name, statement in (("purchase velocity", AS.PURCHASE_VELOCITY),
                            ("merchant risk ranking", AS.MERCHANT_RISK_RANKING),
                            ("category fraud rate", AS.CATEGORY_FRAUD_RATE)):
        print(f"{name}:")
        AS.run_statement(spark, statement).show(5, truncate=False)
    return catalog.describe_tables(spark)


def rejected_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_for(spark, source_dir).rechazos


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, whether the loaded and rejected rows add up to the sources', in rows and money."""
    return RC.reconcile_load(sources(spark, source_dir), warehouse_for(spark, source_dir))


def read_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.dimension_keys(warehouse_for(spark, source_dir))


def full_refresh_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads a fresh warehouse folder, then publishes an emptied version of all four tables."""
    root = scratch_path(spark, "refresh")
    W.run_fraud_warehouse_load(spark, source_dir, root)
    return store.full_refresh(spark, root)


def _prepared(spark: SparkSession, source_dir: str) -> W.PreparedLoad:
    return W.prepare_load(sources(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_not_null(_prepared(spark, source_dir).raw_tables())


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_unique(_prepared(spark, source_dir).raw_tables())


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_foreign_keys(_prepared(spark, source_dir).raw_tables())


def check_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_bounds(_prepared(spark, source_dir).raw_tables())


def validate_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.validation_summary(_prepared(spark, source_dir).raw_tables())


# ----------------------------------------------------------------------------- reports


def _report(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(warehouse_for(spark, source_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


wide_transaction_view = _report(R.wide_transaction_view)
purchase_velocity = _report(R.purchase_velocity)
purchase_gaps = _report(R.purchase_gaps)
merchant_risk_ranking = _report(R.merchant_risk_ranking)
merchant_fraud_loss = _report(R.merchant_fraud_loss)
category_fraud_rate = _report(R.category_fraud_rate)
sliced_kpis = _report(R.sliced_kpis)
formatted_kpis = _report(R.formatted_kpis)
sliced_top_merchants = _report(R.sliced_top_merchants)
sliced_category_rates = _report(R.sliced_category_rates)
category_rate_share = _report(R.category_rate_share)
category_options = _report(R.category_options)
incident_share = _report(R.incident_share)
fraud_by_time = _report(R.fraud_by_time)
fraud_by_profile = _report(R.fraud_by_profile)
daily_fraud_trend = _report(R.daily_fraud_trend)
weekday_hour_fraud_matrix = _report(R.weekday_hour_fraud_matrix)
fraud_by_age_band = _report(R.fraud_by_age_band)
customer_risk_profile = _report(R.customer_risk_profile)
merchant_fraud_rate = _report(R.merchant_fraud_rate)
location_fraud_loss = _report(R.location_fraud_loss)
card_token_summary = _report(R.card_token_summary)
score_band_fraud_rate = _report(R.score_band_fraud_rate)
score_threshold_confusion = _report(R.score_threshold_confusion)
fraud_loss_concentration = _report(R.fraud_loss_concentration)
velocity_alerts = _report(R.velocity_alerts)
impossible_travel = _report(R.impossible_travel)
dormant_reactivation = _report(R.dormant_reactivation)
customer_rolling_spend = _report(R.customer_rolling_spend)
purchase_bursts = _report(R.purchase_bursts)
dashboard_slice_summary = _report(R.dashboard_slice_summary)


def common_point_of_compromise(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.common_point_of_compromise(sources(spark, source_dir))


def merchant_state_at_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every purchase with its merchant's fraud history as it stood just before."""
    return H.merchant_state_at_purchase(H.known_purchases(sources(spark, source_dir)))


def fraud_dense_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and merchants by how dense the group of frauds around them is."""
    return DG.fraud_dense_groups(H.known_purchases(sources(spark, source_dir)))


def time_to_first_fraud(spark: SparkSession, source_dir: str) -> DataFrame:
    """The share of suspicious and other customers still free of fraud after n days."""
    src = sources(spark, source_dir)
    return ES.time_to_first_fraud(H.known_purchases(src), src["suspicious"])


def fraud_rate_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's fraud rate with a 95% interval; a transaction counts once per category."""
    return ES.fraud_rate_intervals(H.categorised_purchases(sources(spark, source_dir)))


def prevention_rule_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many frauds the automatic prevention rules would have caught, and what only one catches."""
    return PV.rule_backtest(PV.purchase_evidence(sources(spark, source_dir)))


def pending_fraud_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes one case per customer with purchases that await a fraud verdict, and reads them."""
    root = scratch_path(spark, "cases")
    PV.publish_cases(PV.pending_cases(PV.purchase_evidence(sources(spark, source_dir))), root)
    return PV.open_cases(spark, root)


def base_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The base staged rows (copy 0) without generating the other copies."""
    return ST.stage_fact(sources(spark, source_dir), ST.BASE_ONLY)


# ----------------------------------------------------------------------------- sketches


def approx_distinct_customers_per_merchant(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.distinct_customers_per_merchant(base_rows(spark, source_dir))


def approx_score_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.score_quantiles(base_rows(spark, source_dir))


def approx_top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.most_frequent(sources(spark, source_dir)["records"], "customerid")


# ----------------------------------------------------------------------------- models, graph


def fraud_probability_by_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.fit_score_logistic(base_rows(spark, source_dir))


def _base_with_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    src = sources(spark, source_dir)
    customers = D.customer_rows(src).select(
        F.col("customerid").alias("customer_id"), "edad", "es_sospechoso",
        F.col("saldo_cuenta").alias("saldo"))
    return ST.stage_fact(src, ST.BASE_ONLY).join(customers, "customer_id", "left")


def fraud_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trains on transactions whose id modulo 5 is not 0 and scores the held-out fifth."""
    rows = _base_with_customers(spark, source_dir)
    return M.fraud_classifier(rows, F.pmod(F.col("transaction_id"), F.lit(5)) != 0)


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.customer_segments(base_rows(spark, source_dir))


def fraud_ring_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return G.fraud_rings(base_rows(spark, source_dir))


def merchant_risk_propagation(spark: SparkSession, source_dir: str) -> DataFrame:
    return G.risk_propagation(base_rows(spark, source_dir))


# ----------------------------------------------------------------------------- streaming


def _stream_parts(spark: SparkSession, source_dir: str):
    src = sources(spark, source_dir)
    sides = {k: v for k, v in src.items() if k != "records"}
    # As a pattern the path may be a single file too, which a plain stream path may not.
    records = SP.record_stream(spark, f"{source_dir}/{SOURCES['records'][0]}.[p]arquet")
    return records, sides


def streaming_transaction_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams the records through enrichment into a table and returns the table."""
    records, sides = _stream_parts(spark, source_dir)
    work = scratch_path(spark, "stream-enrich")
    SP.enrich_to_table(records, sides, f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def streaming_category_fraud_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    records, sides = _stream_parts(spark, source_dir)
    work = scratch_path(spark, "stream-category")
    SP.run_aggregate(SP.category_counts(SP.enrich(records, sides)),
                     f"{work}/out", f"{work}/checkpoint")
    return SP.category_rates(spark, f"{work}/out")


def streaming_merchant_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    records, sides = _stream_parts(spark, source_dir)
    work = scratch_path(spark, "stream-merchant")
    SP.run_aggregate(SP.merchant_counts(SP.enrich(records, sides)),
                     f"{work}/out", f"{work}/checkpoint")
    return SP.merchant_losses(spark, f"{work}/out")


def streaming_hourly_fraud_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    records, sides = _stream_parts(spark, source_dir)
    work = scratch_path(spark, "stream-hourly")
    SP.run_aggregate(SP.hourly_counts(SP.enrich(records, sides)),
                     f"{work}/out", f"{work}/checkpoint")
    return SP.hourly_totals(spark, f"{work}/out")


def card_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's purchases in sessions without a pause above 30 minutes."""
    src = sources(spark, source_dir)
    amounts = src["amount"].dropDuplicates(["transactionid"])
    purchases = H.known_purchases(src).join(
        amounts.select(F.col("transactionid").alias("transaction_id"),
                       F.col("transactionamount").alias("monto")), "transaction_id", "left")
    return H.sessions(purchases)


def _arriving_purchases(spark: SparkSession, source_dir: str, label: str) -> DataFrame:
    """All purchases with amount, from the transactions' metadata read as a stream."""
    src = sources(spark, source_dir)
    metadata = SP.record_stream(spark, f"{source_dir}/{SOURCES['metadata'][0]}.[p]arquet",
                                source="metadata")
    amounts = src["amount"].select("transactionid", "transactionamount").dropDuplicates(
        ["transactionid"])
    purchases = src["records"].select("transactionid", "customerid").dropDuplicates(
        ["transactionid"]).join(amounts, "transactionid", "left")
    work = scratch_path(spark, label)
    SP.run_aggregate(SP.purchase_groups(metadata, purchases), f"{work}/out", f"{work}/checkpoint")
    return SP.arrived_purchases(spark, f"{work}/out")


def streaming_card_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same sessions, from the transactions' metadata read as a stream."""
    return H.sessions(_arriving_purchases(spark, source_dir, "stream-sessions"))


def streaming_customer_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases far above what their customer usually spends, from metadata read as a stream."""
    return H.high_purchases(_arriving_purchases(spark, source_dir, "stream-baseline"))


def streaming_velocity_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams the transactions' metadata through the card-cloning rule and returns its alerts."""
    metadata = SP.record_stream(spark, f"{source_dir}/{SOURCES['metadata'][0]}.[p]arquet",
                                source="metadata")
    work = scratch_path(spark, "stream-velocity")
    SP.run_aggregate(SP.velocity_groups(metadata, sources(spark, source_dir)["records"]),
                     f"{work}/out", f"{work}/checkpoint")
    return SP.raised_alerts(spark, f"{work}/out")
