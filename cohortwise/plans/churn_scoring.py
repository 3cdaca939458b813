"""The churn scoring job: features, split, scaling, fit, accuracy, scores, bands, checked replace."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise import DEFAULT_AS_OF
from cohortwise.functions import as_date
from cohortwise.operators import churn_model as cm
from cohortwise.operators.quality import check_scores
from cohortwise.plans.releases import read_release, write_release
from cohortwise.plans.storage import files_stamp
from cohortwise.sources import read_table
from cohortwise.sources.schemas import SCORE_SCHEMA
from cohortwise.sources.tables import table_path


class ScoreCheckFailed(RuntimeError):
    """New scores broke the table's constraints; the previous table was kept."""


@dataclass(frozen=True)
class ScoringReport:
    accuracy: float
    test_accounts: int
    band_counts: dict[str, int]
    coefficients: dict[str, float]


def write_risk_scores(
    spark: SparkSession,
    bands: DataFrame,
    customers: DataFrame,
    target: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
) -> dict[str, int]:
    """Replace the score table at ``target`` with ``bands`` stamped with ``as_of``; return band counts.

    The rows are written as a new release and checked there (unique, non-null,
    known ``customer_id``).  Readers are switched to it only when every check
    passes, so neither a failed check nor a run that stops midway touches the
    scores in use.  Read them with ``read_release(spark, target)["scores"]``.
    """
    stamped = bands.withColumn("scored_date", as_date(as_of))
    typed = stamped.select([F.col(f.name).cast(f.dataType) for f in SCORE_SCHEMA.fields])
    draft = write_release(spark, target, {"scores": typed})
    scores = draft.tables["scores"]
    violations = {r["check"]: r["violations"] for r in check_scores(scores, customers).collect()}
    if any(violations.values()):
        draft.discard()
        raise ScoreCheckFailed(f"score table constraints violated: {violations}")
    counts = {r["risk_band"]: r["customers"] for r in cm.risk_band_counts(scores).collect()}
    draft.publish()
    return counts


def fit(
    customers: DataFrame,
    subscriptions: DataFrame,
    revenue: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
) -> tuple[DataFrame, cm.ChurnModel]:
    """Standardised features of every account and the model fitted on the training accounts.

    The feature table is checkpointed to the session's shared checkpoint
    folder, so the statistics, the fit and the scores read it instead of
    deriving it again.
    """
    features = cm.churn_features(customers, subscriptions, revenue, as_of).checkpoint()
    scaler = cm.fit_scaler(features)
    standardized = cm.standardize(features, scaler)
    return standardized, cm.fit_churn_model(standardized, scaler)


#: Part of a stored fit's name; raise it when features or objective change.
FIT_VERSION = 1


def stored_fit(spark: SparkSession, tables_dir: str, store: str, as_of: dt.date | str = DEFAULT_AS_OF) -> tuple[DataFrame, cm.ChurnModel]:
    """What :func:`fit` gives for the tables in ``tables_dir``, fitted once for as long as their files stay the same.

    The fit is kept below ``store`` under a stamp of the input files, so other
    sessions find it too.  Any change to the files gives another stamp.
    """
    names = ("customers", "subscriptions", "revenue_events")
    stamp = files_stamp(spark, [table_path(tables_dir, name) for name in names])
    target = f"{store.rstrip('/')}/v{FIT_VERSION}-{as_of}-{stamp}"
    kept = read_release(spark, target)
    if not kept:
        standardized, model = fit(*[read_table(spark, tables_dir, name) for name in names], as_of)
        write_release(spark, target, {"features": standardized, "model": cm.model_table(spark, model)}).publish()
        kept = read_release(spark, target)
    return kept["features"], cm.read_model(kept["model"])


def churn_risk_scoring(
    spark: SparkSession,
    customers: DataFrame,
    subscriptions: DataFrame,
    revenue: DataFrame,
    target: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
) -> tuple[DataFrame, ScoringReport]:
    """Score every account and replace the score table at ``target`` as a whole, once the new scores pass their checks."""
    standardized, model = fit(customers, subscriptions, revenue, as_of)
    bands = cm.risk_bands(cm.churn_scores(model, standardized))
    acc = cm.churn_accuracy(model, standardized).first()
    counts = write_risk_scores(spark, bands, customers, target, as_of)
    report = ScoringReport(
        accuracy=float(acc["accuracy"] or 0.0),
        test_accounts=int(acc["test_accounts"]),
        band_counts=counts,
        coefficients={"intercept": model.intercept, **model.coefficients},
    )
    return read_release(spark, target)["scores"], report
