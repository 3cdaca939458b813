"""Published results, one function each, taking ``(spark, tables_dir)``.

``tables_dir`` is the folder holding the input tables as Parquet
(``customers.parquet``, ``subscriptions.parquet``, ``marketing_touchpoints.parquet``,
``revenue_events.parquet``, ``plan_prices.parquet``).  Each function reads what
it needs with the declared schemas and returns a lazy DataFrame; nothing runs
until the caller acts on it.  The evaluation date is 2024-06-30 throughout.

Jobs that write (the loads, the scoring run, the dashboard refresh and the
streams) run when called, each in a fresh folder below the session's
``spark.checkpoint.dir``, and return a DataFrame over what they wrote.  The
churn results share one model fit, kept there until the input files change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions import month_start
from cohortwise.operators import (
    attribution,
    billing,
    books,
    channel_effect,
    churn_model,
    churn_outlook,
    companies,
    economics,
    journeys,
    quality,
    retention,
    revenue,
)
from cohortwise.plans import churn_forecast as forecasting
from cohortwise.plans import churn_scoring, conforming, dashboard, loading
from cohortwise.plans.releases import read_release, write_release
from cohortwise.plans.storage import read_if_exists, run_id
from cohortwise.session import shared_dir
from cohortwise.sources import Tables, read_table, read_tables
from cohortwise.sources.schemas import SCHEMAS
from cohortwise.sources.tables import table_path
from cohortwise.streaming import jobs as streams


def _customers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "customers")


def _touches(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "marketing_touchpoints")


def _revenue(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "revenue_events")


def _subscriptions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "subscriptions")


def _prices(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "plan_prices")


# ---------------------------------------------------------------- retention


def customer_lifetimes(spark: SparkSession, base: str) -> DataFrame:
    """Signup cohort month and calendar months active of every account."""
    return retention.customer_lifetimes(_customers(spark, base))


def _published(df: DataFrame, view: str) -> DataFrame:
    """Register ``df`` as the session view the dashboard reads, and return it."""
    df.createOrReplaceTempView(view)
    return df


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Retention curve, ages 0-18, per signup cohort and tier; published as vw_cohort_retention."""
    return _published(retention.cohort_retention(_customers(spark, base)), "vw_cohort_retention")


def retention_milestones(spark: SparkSession, base: str) -> DataFrame:
    """Percent of each cohort and tier still active after 1, 3, 6 and 12 months."""
    return retention.retention_milestones(_customers(spark, base))


def churn_acceleration(spark: SparkSession, base: str) -> DataFrame:
    """Churned accounts per month and tier, and the change from the tier's previous churn month."""
    return retention.churn_acceleration(_customers(spark, base))


def retention_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Retention heatmap over all tiers: one row per cohort, one column per age."""
    return retention.retention_matrix(_customers(spark, base))


def monthly_churn_rate(spark: SparkSession, base: str) -> DataFrame:
    """Accounts lost in each month over accounts active at its start, per tier."""
    return retention.monthly_churn_rate(_customers(spark, base))


def retention_by_first_channel(spark: SparkSession, base: str) -> DataFrame:
    """Retention milestones grouped by the channel of the first touch."""
    return retention.retention_by_first_channel(_customers(spark, base), _touches(spark, base))


def tier_slice_retention(spark: SparkSession, base: str) -> DataFrame:
    """The first ten Enterprise cohort-retention rows, as the dashboard slicer shows them."""
    return retention.tier_slice_retention(_customers(spark, base))


# ---------------------------------------------------------------- economics


def cac_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Acquisition cost per channel and signup month of the touched accounts."""
    return economics.cac_by_month(_touches(spark, base), _customers(spark, base))


def approx_cac_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Acquisition cost per channel and signup month with a sketch count of accounts."""
    return economics.approx_cac_by_month(_touches(spark, base), _customers(spark, base))


def customer_ltv(spark: SparkSession, base: str) -> DataFrame:
    """Realised revenue, payment count and months active per account."""
    return economics.customer_ltv(_customers(spark, base), _revenue(spark, base))


def ltv_by_tier(spark: SparkSession, base: str) -> DataFrame:
    """Average lifetime value, lifetime months and monthly value per tier."""
    return economics.ltv_by_tier(_customers(spark, base), _revenue(spark, base))


def channel_cac(spark: SparkSession, base: str) -> DataFrame:
    """All-time acquisition cost per channel over every touch."""
    return economics.channel_cac(_touches(spark, base))


def channel_cac_by_tier(spark: SparkSession, base: str) -> DataFrame:
    """All-time acquisition cost per channel and tier of known accounts."""
    return economics.channel_cac(_touches(spark, base), _customers(spark, base), by=["plan_tier"])


def channel_ltv(spark: SparkSession, base: str) -> DataFrame:
    """Touch-weighted mean lifetime revenue of paying accounts per channel."""
    return economics.channel_ltv(
        _touches(spark, base), _customers(spark, base), _revenue(spark, base)
    )


def unit_economics(spark: SparkSession, base: str) -> DataFrame:
    """Spend, CAC, LTV, ratio and health per channel and tier; published as vw_unit_economics."""
    df = economics.unit_economics(_touches(spark, base), _customers(spark, base), _revenue(spark, base))
    return _published(df, "vw_unit_economics")


def unit_economics_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Spend, CAC, LTV, ratio and health per channel over all tiers."""
    return economics.unit_economics(
        _touches(spark, base), _customers(spark, base), _revenue(spark, base), by=()
    )


def channel_profitability(spark: SparkSession, base: str) -> DataFrame:
    """CAC beside LTV per channel, best ratio first."""
    return economics.channel_profitability(
        _touches(spark, base), _customers(spark, base), _revenue(spark, base)
    )


def channel_revenue_effect(spark: SparkSession, base: str) -> DataFrame:
    """Early revenue that goes with each channel, all other channels being equal."""
    return channel_effect.channel_revenue_effect(_customers(spark, base), _touches(spark, base), _revenue(spark, base))


def payback_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Months of average monthly revenue needed to repay each channel's CAC."""
    return economics.payback_by_channel(
        _touches(spark, base), _customers(spark, base), _revenue(spark, base)
    )


# ---------------------------------------------------------------- attribution


def single_touch_attribution(spark: SparkSession, base: str) -> DataFrame:
    """First-touch and last-touch revenue credit per channel."""
    return attribution.single_touch_attribution(
        _touches(spark, base), _customers(spark, base), _revenue(spark, base)
    )


def linear_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Equal credit to every touch of a paying account, per channel."""
    return attribution.linear_attribution(_touches(spark, base), _revenue(spark, base))


def time_decay_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Seven-day half-life decay credit per channel."""
    return attribution.time_decay_attribution(
        _touches(spark, base), _customers(spark, base), _revenue(spark, base)
    )


def time_decay_attribution_rounded(spark: SparkSession, base: str) -> DataFrame:
    """Decay credit with raw weights rounded to one decimal first."""
    return attribution.time_decay_attribution(
        _touches(spark, base), _customers(spark, base), _revenue(spark, base), weight_scale=1
    )


def attribution_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Four models per channel and tier; published as vw_attribution_comparison."""
    df = attribution.attribution_comparison(
        _touches(spark, base), _customers(spark, base), _revenue(spark, base)
    )
    return _published(df, "vw_attribution_comparison")


def attribution_comparison_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Four models per channel over all tiers."""
    return attribution.attribution_comparison(
        _touches(spark, base), _customers(spark, base), _revenue(spark, base), by=()
    )


def attribution_comparison_rounded(spark: SparkSession, base: str) -> DataFrame:
    """Four models per channel and tier with rounded decay weights."""
    return attribution.attribution_comparison(
        _touches(spark, base), _customers(spark, base), _revenue(spark, base), weight_scale=1
    )


def attribution_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Attributed revenue per channel, one column per model."""
    return attribution.attribution_matrix(attribution_comparison_by_channel(spark, base))


# ---------------------------------------------------------------- journeys


def flag_conversion_touch(spark: SparkSession, base: str) -> DataFrame:
    """Recomputed conversion flag: each account's latest touch."""
    return journeys.flag_conversion_touch(_touches(spark, base))


def conversion_lag_by_first_channel(spark: SparkSession, base: str) -> DataFrame:
    """Days from first touch to signup, by first-touch channel."""
    return journeys.conversion_lag_by_first_channel(_touches(spark, base), _customers(spark, base))


def daily_channel_spend(spark: SparkSession, base: str) -> DataFrame:
    """Daily spend, touches and accounts reached per channel."""
    return journeys.daily_channel_spend(_touches(spark, base))


def approx_channel_reach(spark: SparkSession, base: str) -> DataFrame:
    """Touches and approximate accounts reached per channel and month."""
    return journeys.approx_channel_reach(_touches(spark, base))


def top_touch_accounts(spark: SparkSession, base: str) -> DataFrame:
    """The twenty accounts with the most touches and their share."""
    return journeys.top_touch_accounts(_touches(spark, base))


# ---------------------------------------------------------------- revenue and MRR


def monthly_mrr_by_tier(spark: SparkSession, base: str) -> DataFrame:
    """Month-end MRR and active accounts per tier."""
    return revenue.monthly_mrr_by_tier(_subscriptions(spark, base))


def mrr_movements(spark: SparkSession, base: str) -> DataFrame:
    """Monthly MRR bridge: new, expansion, contraction, churned and net change."""
    return revenue.mrr_movements(_subscriptions(spark, base))


def monthly_revenue_by_tier(spark: SparkSession, base: str) -> DataFrame:
    """Collected revenue, payments and refunds per month and tier."""
    return revenue.monthly_revenue_by_tier(_revenue(spark, base), _customers(spark, base))


def cohort_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per signup cohort, tier and months since signup."""
    return revenue.cohort_revenue(_revenue(spark, base), _customers(spark, base))


def cohort_ltv_curve(spark: SparkSession, base: str) -> DataFrame:
    """Average cumulative revenue per account by age, per cohort and tier."""
    return revenue.cohort_ltv_curve(_revenue(spark, base), _customers(spark, base))


def customer_360(spark: SparkSession, base: str) -> DataFrame:
    """One profile row per account: lifetime, revenue, journey and current MRR."""
    return revenue.customer_360(
        _customers(spark, base),
        _subscriptions(spark, base),
        _touches(spark, base),
        _revenue(spark, base),
    )


# ---------------------------------------------------------------- billing


def billing_schedule(spark: SparkSession, base: str) -> DataFrame:
    """Expected list-price charges every 30 days until churn or the evaluation date."""
    return billing.billing_schedule(_customers(spark, base), _prices(spark, base))


def subscription_ledger(spark: SparkSession, base: str) -> DataFrame:
    """MRR ledger rebuilt from list price, recorded plan changes and churn."""
    return billing.subscription_ledger(
        _customers(spark, base), _subscriptions(spark, base), _prices(spark, base)
    )


def billing_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Expected charges against recorded payments per account."""
    return billing.billing_reconciliation(
        _customers(spark, base), _prices(spark, base), _revenue(spark, base)
    )


# ---------------------------------------------------------------- churn model


def churn_features(spark: SparkSession, base: str) -> DataFrame:
    """The six churn-model features of every account."""
    return churn_model.churn_features(
        _customers(spark, base), _subscriptions(spark, base), _revenue(spark, base)
    )


def split_customers(spark: SparkSession, base: str) -> DataFrame:
    """Seeded, order-independent 80/20 holdout split of accounts."""
    return churn_model.split_customers(_customers(spark, base))


def standardize_features(spark: SparkSession, base: str) -> DataFrame:
    """Features z-scored with training-account statistics."""
    features = churn_features(spark, base).checkpoint()
    return churn_model.standardize(features, churn_model.fit_scaler(features))


def _fitted(spark: SparkSession, base: str):
    """Standardised features and the fitted model, fitted once per state of the input files."""
    return churn_scoring.stored_fit(spark, base, f"{shared_dir(spark)}/cohortwise/churn_fits")


def churn_model_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """Intercept and coefficients of the fitted churn model."""
    return churn_model.model_coefficients(spark, _fitted(spark, base)[1])


def churn_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Share of holdout accounts the model classifies correctly."""
    standardized, model = _fitted(spark, base)
    return churn_model.churn_accuracy(model, standardized)


def churn_scores(spark: SparkSession, base: str) -> DataFrame:
    """Churn risk score 0-100 of every account."""
    standardized, model = _fitted(spark, base)
    return churn_model.churn_scores(model, standardized)


def risk_bands(spark: SparkSession, base: str) -> DataFrame:
    """Low, Medium or High band of every account's score."""
    return churn_model.risk_bands(churn_scores(spark, base))


def risk_band_counts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts per risk band, empty bands as zero."""
    return churn_model.risk_band_counts(risk_bands(spark, base))


def value_at_risk(spark: SparkSession, base: str) -> DataFrame:
    """Lifetime revenue against risk, flagging valuable high-risk accounts."""
    return churn_model.value_at_risk(
        _customers(spark, base), _revenue(spark, base), risk_bands(spark, base)
    )


def churn_risk_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Mean score and high-risk accounts per tier and industry."""
    return churn_model.churn_risk_by_segment(_customers(spark, base), risk_bands(spark, base))


# ---------------------------------------------------------------- churn ahead


def churn_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Accounts active at each month end, with features as known then and churn in the next 90 days."""
    return churn_outlook.churn_snapshots(_customers(spark, base), _subscriptions(spark, base), _revenue(spark, base))


def churn_signals(spark: SparkSession, base: str) -> DataFrame:
    """Churn within 90 days of a downgrade, upgrade, refund or missed payment against churn without it."""
    return churn_outlook.churn_signals(_customers(spark, base), _subscriptions(spark, base), _revenue(spark, base))


def churn_survival_curve(spark: SparkSession, base: str) -> DataFrame:
    """Kaplan-Meier survival per tier and month since signup."""
    return churn_outlook.churn_survival_curve(_customers(spark, base))


def ltv_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Paid revenue of active accounts and what they may pay in the next 12 months."""
    return churn_outlook.ltv_forecast(_customers(spark, base), _subscriptions(spark, base), _revenue(spark, base))


# ---------------------------------------------------------------- the books


def recognized_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Billed, earned and deferred revenue per month and tier."""
    return books.recognized_revenue(_revenue(spark, base), _customers(spark, base))


def revenue_restatements(spark: SparkSession, base: str) -> DataFrame:
    """Revenue of each month as it was known at later month ends."""
    return books.revenue_restatements(_revenue(spark, base))


def mrr_billing_gap(spark: SparkSession, base: str) -> DataFrame:
    """Charges against the MRR agreed at that time, per account."""
    return books.mrr_billing_gap(_subscriptions(spark, base), _revenue(spark, base))


def company_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Companies that hold several accounts, with replaced ones and joint revenue."""
    return companies.company_accounts(_customers(spark, base), _revenue(spark, base))


def channel_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Moves from one channel to the next until signup."""
    return journeys.channel_transitions(_touches(spark, base), _customers(spark, base))


# ---------------------------------------------------------------- load checks


def table_counts(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows of each input table."""
    return quality.table_counts(
        _customers(spark, base), _subscriptions(spark, base), _touches(spark, base), _revenue(spark, base)
    )


def input_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Violations per table and data-quality check."""
    return quality.input_quality_report(
        _customers(spark, base), _subscriptions(spark, base), _touches(spark, base), _revenue(spark, base)
    )


# ---------------------------------------------------------------- batch jobs with outputs


#: Files a stream takes up per batch, so that a long backlog is worked off in steps.
FILES_PER_BATCH = 1000


def _work_dir(spark: SparkSession, name: str, work_dir: str | None) -> str:
    """The folder a job keeps its tables and progress in.

    A job given the same ``work_dir`` again goes on where it stopped.  Without one it starts afresh
    below the session's shared checkpoint folder.
    """
    return work_dir.rstrip("/") if work_dir else f"{shared_dir(spark)}/cohortwise/{name}/{run_id()}"


def _tables(spark: SparkSession, base: str) -> Tables:
    return read_tables(spark, base)


def load_input_tables(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Typed, idempotent load with quarantine; counts per table."""
    return loading.load_input_tables(spark, base, _work_dir(spark, "load_input_tables", work_dir))


def churn_risk_scoring(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """End-to-end scoring run replacing the checked score table."""
    target = f"{_work_dir(spark, 'churn_risk_scoring', work_dir)}/churn_risk_scores"
    scores, _report = churn_scoring.churn_risk_scoring(
        spark, _customers(spark, base), _subscriptions(spark, base), _revenue(spark, base), target
    )
    return scores


def churn_forecast(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Publishes churn forecasts; returns those of the test month end and of accounts active now."""
    release = forecasting.forecast_churn(spark, churn_snapshots(spark, base), _work_dir(spark, "churn_forecast", work_dir))
    return release["test"].unionByName(release["forecast"])


def account_months(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Writes the account-month table that reports are sliced from."""
    target = _work_dir(spark, "account_months", work_dir)
    table = books.account_month_table(_customers(spark, base), _subscriptions(spark, base), _revenue(spark, base))
    write_release(spark, target, {"account_months": table}).publish()
    return read_release(spark, target)["account_months"]


def conform_input_tables(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Writes accounts, subscriptions and touches with one spelling per label; returns all stored labels."""
    return conforming.conform_input_tables(spark, _tables(spark, base), _work_dir(spark, "conform_input_tables", work_dir))


def refresh_dashboard_views(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Writes and publishes the three dashboard tables."""
    return dashboard.refresh_dashboard_views(
        spark, _tables(spark, base), _work_dir(spark, "refresh_dashboard_views", work_dir)
    )


def dashboard_release(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Publishes the four dashboard data sets as one release."""
    return dashboard.publish_dashboard(spark, _tables(spark, base), _work_dir(spark, "dashboard_release", work_dir))


def incremental_revenue_load(spark: SparkSession, base: str, runs: int = 4, work_dir: str | None = None) -> DataFrame:
    """Payments loaded in arrival-time runs, each event once."""
    target = _work_dir(spark, "incremental_revenue_load", work_dir)
    source = _revenue(spark, base)
    _, loaded = loading.last_load(spark, target)
    for cutoff in loading.arrival_cutoffs(source, runs, loaded):
        loading.incremental_revenue_load(spark, source, target, cutoff)
    return read_if_exists(spark, f"{target}/revenue_events", SCHEMAS["revenue_events"])


def upsert_customer_ltv(spark: SparkSession, base: str, batches: int = 4, work_dir: str | None = None) -> DataFrame:
    """Per-account revenue table merged batch by batch."""
    target = _work_dir(spark, "upsert_customer_ltv", work_dir)
    source = _revenue(spark, base)
    last, merged = loading.last_batch(spark, target)
    for number, cutoff in enumerate(loading.arrival_cutoffs(source, batches, merged), start=last + 1):
        loading.upsert_customer_ltv(spark, source, target, number, cutoff)
    return loading.current_customer_ltv(spark, target)


# ---------------------------------------------------------------- streaming


def _stream(spark, base, table, run, result, name, work_dir) -> DataFrame:
    work = _work_dir(spark, name, work_dir)
    run(spark, table_path(base, table), work, max_files_per_trigger=FILES_PER_BATCH)
    return result(spark, work)


def stream_touchpoint_ingest(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Streamed touches: clean table and quarantine."""
    return _stream(
        spark, base, "marketing_touchpoints", streams.run_touchpoint_ingest,
        streams.touchpoint_ingest_result, "stream_touchpoint_ingest", work_dir,
    )


def stream_daily_revenue(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Streamed daily revenue per event type, late rows set aside."""
    return _stream(
        spark, base, "revenue_events", streams.run_daily_revenue,
        streams.daily_revenue_result, "stream_daily_revenue", work_dir,
    )


def stream_channel_spend_daily(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Streamed daily spend per channel, late rows set aside."""
    return _stream(
        spark, base, "marketing_touchpoints", streams.run_channel_spend_daily,
        streams.channel_spend_daily_result, "stream_channel_spend_daily", work_dir,
    )


def stream_first_last_touch(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Streamed per-account first and last touch."""
    return _stream(
        spark, base, "marketing_touchpoints", streams.run_first_last_touch,
        streams.first_last_touch_result, "stream_first_last_touch", work_dir,
    )


def stream_account_mrr(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Streamed current MRR per account."""
    return _stream(
        spark, base, "subscriptions", streams.run_account_mrr,
        streams.account_mrr_result, "stream_account_mrr", work_dir,
    )


def cohort_payback_months(spark: SparkSession, base: str) -> DataFrame:
    """Months until each signup month and first-touch channel has earned back its acquisition spend."""
    return economics.cohort_payback_months(_touches(spark, base), _customers(spark, base), _revenue(spark, base))


def expansion_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Expansion and contraction MRR per month and first-touch channel."""
    return revenue.expansion_by_channel(_subscriptions(spark, base), _touches(spark, base), _customers(spark, base))


def refund_rate_by_tier(spark: SparkSession, base: str) -> DataFrame:
    """Refunds against collected payments per month and tier."""
    return revenue.refund_rate_by_tier(_revenue(spark, base), _customers(spark, base))


def ltv_quantiles_by_tier(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile lifetime revenue per tier."""
    return economics.ltv_quantiles_by_tier(_customers(spark, base), _revenue(spark, base))


def net_revenue_retention(spark: SparkSession, base: str) -> DataFrame:
    """Net and gross MRR retention per cohort and tier by age."""
    return revenue.net_revenue_retention(_subscriptions(spark, base), _customers(spark, base))


def mrr_by_first_channel(spark: SparkSession, base: str) -> DataFrame:
    """Month-end MRR and active accounts per first-touch channel."""
    return revenue.mrr_by_first_channel(
        _subscriptions(spark, base), _touches(spark, base), _customers(spark, base)
    )


def churn_risk_calibration(spark: SparkSession, base: str) -> DataFrame:
    """Observed churn share per band of predicted probability, holdout accounts."""
    standardized, model = _fitted(spark, base)
    return churn_model.churn_risk_calibration(model, standardized)


def attribution_by_signup_month(spark: SparkSession, base: str) -> DataFrame:
    """Four models per channel and signup month."""
    customers = _customers(spark, base).withColumn("signup_month", month_start("signup_date"))
    return attribution.attribution_comparison(
        _touches(spark, base), customers, _revenue(spark, base), by=["signup_month"]
    )


def dunning_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Recent expected charges that no payment settled, per account."""
    return billing.dunning_candidates(_customers(spark, base), _prices(spark, base), _revenue(spark, base))
