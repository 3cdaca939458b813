"""Every result with a plain-SQL statement matches it, on clean and on odd data."""

import pytest

from cohortwise import jobs
from cohortwise.oracles import oracle_sql
from tests.compare import assert_matches_sql
from tests.conftest import data_dir

SQL = oracle_sql()

# Result name -> number of leading key columns (used to line rows up).
KEY_COLUMNS = {
    "customer_lifetimes": 1,
    "cohort_retention": 3,
    "retention_milestones": 2,
    "churn_acceleration": 2,
    "retention_matrix": 1,
    "monthly_churn_rate": 2,
    "retention_by_first_channel": 1,
    "tier_slice_retention": 2,
    "cac_by_month": 2,
    "customer_ltv": 1,
    "ltv_by_tier": 1,
    "channel_cac": 1,
    "channel_cac_by_tier": 2,
    "channel_ltv": 1,
    "unit_economics": 2,
    "unit_economics_by_channel": 1,
    "channel_profitability": 1,
    "payback_by_channel": 1,
    "cohort_payback_months": 2,
    "expansion_by_channel": 2,
    "refund_rate_by_tier": 2,
    "single_touch_attribution": 2,
    "linear_attribution": 1,
    "time_decay_attribution": 1,
    "time_decay_attribution_rounded": 1,
    "attribution_comparison": 3,
    "attribution_comparison_by_channel": 2,
    "attribution_comparison_rounded": 3,
    "attribution_matrix": 1,
    "flag_conversion_touch": 1,
    "conversion_lag_by_first_channel": 1,
    "daily_channel_spend": 2,
    "top_touch_accounts": 1,
    "monthly_mrr_by_tier": 2,
    "mrr_movements": 1,
    "monthly_revenue_by_tier": 2,
    "cohort_revenue": 3,
    "cohort_ltv_curve": 3,
    "customer_360": 1,
    "billing_schedule": 2,
    "subscription_ledger": 2,
    "billing_reconciliation": 1,
    "churn_features": 1,
    "table_counts": 0,
    "input_quality_report": 2,
    "stream_touchpoint_ingest": 1,
    "stream_daily_revenue": 2,
    "stream_channel_spend_daily": 2,
    "stream_first_last_touch": 1,
    "stream_account_mrr": 1,
    "incremental_revenue_load": 1,
    "upsert_customer_ltv": 1,
    "load_input_tables": 1,
    "net_revenue_retention": 3,
    "mrr_by_first_channel": 2,
    "attribution_by_signup_month": 3,
    "dunning_candidates": 1,
    "refresh_dashboard_views": 1,
    "account_months": 2,
    "channel_transitions": 2,
    "churn_signals": 2,
    "churn_snapshots": 2,
    "churn_survival_curve": 2,
    "company_accounts": 1,
    "conform_input_tables": 3,
    "ltv_forecast": 1,
    "mrr_billing_gap": 1,
    "recognized_revenue": 2,
    "revenue_restatements": 2,
}


def test_every_oracle_has_a_key_entry():
    assert set(SQL) <= set(KEY_COLUMNS), set(SQL) - set(KEY_COLUMNS)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_oracle(spark, name, dataset):
    base = data_dir(dataset)
    df = getattr(jobs, name)(spark, base)
    assert_matches_sql(df, SQL[name], base, key_len=KEY_COLUMNS[name] or None)
