"""Each job against its reference SQL, on the small tables and on the odd ones.

The odd tables carry NULL ids and values, exact and conflicting repeats, NaN
scores, stray category spellings and orphans.
"""

from __future__ import annotations

import pytest

from centinela.plans import jobs
from centinela.plans import reference_sql as ref
from tests.compare import compare_rows, duckdb_over

# Job -> (reference SQL, whether row order is part of the result).
CASES = {
    "read_source_extracts": (ref.READ_SOURCE_EXTRACTS_SQL, False),
    "conform_source_names": (ref.CONFORM_SOURCE_NAMES_SQL, False),
    "orphan_references": (ref.ORPHAN_REFERENCES_SQL, False),
    "duplicate_source_keys": (ref.DUPLICATE_SOURCE_KEYS_SQL, False),
    "category_spelling_variants": (ref.CATEGORY_SPELLING_VARIANTS_SQL, False),
    "assemble_transactions": (ref.ASSEMBLE_TRANSACTIONS_SQL, False),
    "augment_transactions": (ref.AUGMENT_TRANSACTIONS_SQL, False),
    "card_fingerprint": (ref.CARD_FINGERPRINT_SQL, False),
    "stage_fact_transactions": (ref.STAGE_FACT_TRANSACTIONS_SQL, False),
    "conform_warehouse_types": (ref.CONFORM_WAREHOUSE_TYPES_SQL, False),
    "assign_surrogate_keys": (ref.ASSIGN_SURROGATE_KEYS_SQL, False),
    "build_customer_dimension": (ref.BUILD_CUSTOMER_DIMENSION_SQL, False),
    "build_merchant_dimension": (ref.BUILD_MERCHANT_DIMENSION_SQL, False),
    "build_time_dimension": (ref.BUILD_TIME_DIMENSION_SQL, False),
    "load_warehouse_tables": (ref.LOAD_WAREHOUSE_TABLES_SQL, False),
    "wide_transaction_view": (ref.WIDE_TRANSACTION_VIEW_SQL, False),
    "rejected_transactions": (ref.REJECTED_TRANSACTIONS_SQL, False),
    "load_reconciliation": (ref.LOAD_RECONCILIATION_SQL, False),
    "read_dimension_keys": (ref.READ_DIMENSION_KEYS_SQL, False),
    "validate_warehouse": (ref.VALIDATE_WAREHOUSE_SQL, False),
    "category_fraud_rate": (ref.CATEGORY_FRAUD_RATE_SQL, True),
    "merchant_risk_ranking": (ref.MERCHANT_RISK_RANKING_SQL, True),
    "merchant_fraud_loss": (ref.MERCHANT_FRAUD_LOSS_SQL, False),
    "sliced_kpis": (ref.SLICED_KPIS_SQL, False),
    "formatted_kpis": (ref.FORMATTED_KPIS_SQL, False),
    "sliced_top_merchants": (ref.SLICED_TOP_MERCHANTS_SQL, True),
    "sliced_category_rates": (ref.SLICED_CATEGORY_RATES_SQL, False),
    "category_rate_share": (ref.CATEGORY_RATE_SHARE_SQL, False),
    "category_options": (ref.CATEGORY_OPTIONS_SQL, False),
    "incident_share": (ref.INCIDENT_SHARE_SQL, False),
    "fraud_by_time": (ref.FRAUD_BY_TIME_SQL, False),
    "fraud_by_profile": (ref.FRAUD_BY_PROFILE_SQL, False),
    "fraud_by_age_band": (ref.FRAUD_BY_AGE_BAND_SQL, False),
    "daily_fraud_trend": (ref.DAILY_FRAUD_TREND_SQL, False),
    "weekday_hour_fraud_matrix": (ref.WEEKDAY_HOUR_FRAUD_MATRIX_SQL, False),
    "merchant_fraud_rate": (ref.MERCHANT_FRAUD_RATE_SQL, False),
    "location_fraud_loss": (ref.LOCATION_FRAUD_LOSS_SQL, False),
    "score_band_fraud_rate": (ref.SCORE_BAND_FRAUD_RATE_SQL, False),
    "score_threshold_confusion": (ref.SCORE_THRESHOLD_CONFUSION_SQL, False),
    "customer_risk_profile": (ref.CUSTOMER_RISK_PROFILE_SQL, False),
    "card_token_summary": (ref.CARD_TOKEN_SUMMARY_SQL, False),
    "fraud_loss_concentration": (ref.FRAUD_LOSS_CONCENTRATION_SQL, False),
    "purchase_gaps": (ref.PURCHASE_GAPS_SQL, False),
    "purchase_velocity": (ref.PURCHASE_VELOCITY_SQL, True),
    "velocity_alerts": (ref.VELOCITY_ALERTS_SQL, False),
    "impossible_travel": (ref.IMPOSSIBLE_TRAVEL_SQL, False),
    "dormant_reactivation": (ref.DORMANT_REACTIVATION_SQL, False),
    "customer_rolling_spend": (ref.CUSTOMER_ROLLING_SPEND_SQL, False),
    "purchase_bursts": (ref.PURCHASE_BURSTS_SQL, False),
    "source_profile": (ref.SOURCE_PROFILE_SQL, False),
    "check_not_null": (ref.CHECK_NOT_NULL_SQL, False),
    "streaming_transaction_enrichment": (ref.STREAMING_TRANSACTION_ENRICHMENT_SQL, False),
    "streaming_category_fraud_rate": (ref.STREAMING_CATEGORY_FRAUD_RATE_SQL, False),
    "streaming_merchant_loss": (ref.STREAMING_MERCHANT_LOSS_SQL, False),
    "streaming_hourly_fraud_counts": (ref.STREAMING_HOURLY_FRAUD_COUNTS_SQL, False),
}


@pytest.mark.parametrize("dataset", ["sf_small", "sf_odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, request, dataset, name):
    source_dir = request.getfixturevalue(dataset)
    sql, ordered = CASES[name]
    df = getattr(jobs, name)(spark, source_dir)
    got = [tuple(r) for r in df.collect()]
    con = duckdb_over(source_dir)
    want = con.execute(sql).fetchall()
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in con.description]
    diffs = compare_rows(got, want, ordered=ordered)
    assert not diffs, "\n".join(diffs)
