"""Churn-risk model: features, holdout split, scaling, logistic fit, scores and bands.

Features (one row per account, missing values 0):

* ``tenure_months``            floor(days from signup to ``as_of`` / 30), churn ignored
* ``plan_numeric``             Starter 1, Growth 2, Enterprise 3, anything else 0
* ``plan_change_count``        subscription rows typed exactly 'upgrade' or 'downgrade'
* ``avg_mrr``                  mean of known MRR levels, cancellations' 0 included
* ``total_revenue``            sum of payment amounts, refunds included
* ``days_since_last_payment``  ``as_of`` minus the latest revenue event date

Payments stop and a zero MRR row is written when an account churns, so these
features describe churn that already happened: the model recognises past
churn, and its accuracy is no evidence of forecasting skill.

The model is binary logistic regression minimising
``0.5 * |w|^2 + C * sum(log-loss)`` with an unpenalised intercept, fitted on
features z-scored with the training accounts' means and population standard
deviations.  MLlib minimises ``mean(log-loss) + regParam / 2 * |w|^2``, which
is the same objective divided by ``C * n_train``; so ``regParam = 1 / (C *
n_train)`` and ``standardization=False``.  Fitting runs distributed (each
iteration aggregates gradients on the executors); only the summary statistics
and the seven coefficients come back to the driver, and scoring is a plain
column expression.

MLlib's L-BFGS stops on a relative change of the objective, which leaves the
coefficients about 1e-6 from the optimum.  The fit therefore uses it as a warm
start and finishes with Newton steps on the same objective: each step is one
aggregation of the 7 gradient and 28 Hessian sums over the training rows, and
two or three steps reach the unique minimiser to machine precision.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise import DEFAULT_AS_OF
from cohortwise.functions import as_date
from cohortwise.operators.accounts import account_revenue, account_subscription_summary

FEATURES = (
    "tenure_months",
    "plan_numeric",
    "plan_change_count",
    "avg_mrr",
    "total_revenue",
    "days_since_last_payment",
)

#: Rank of each recognised plan tier; other spellings and null rank 0.
PLAN_RANK = {"Starter": 1, "Growth": 2, "Enterprise": 3}

#: Upper score bound of the Low and Medium bands; higher scores are High.
BAND_EDGES = (30, 60)
BANDS = ("Low", "Medium", "High")


def plan_rank() -> Column:
    """Rank of the account's plan tier, 0 for anything not in :data:`PLAN_RANK`."""
    ranks = F.create_map(*[x for tier, r in PLAN_RANK.items() for x in (F.lit(tier), F.lit(r))])
    return F.coalesce(F.try_element_at(ranks, F.col("plan_tier")), F.lit(0)).cast("int")


def churn_features(
    customers: DataFrame,
    subscriptions: DataFrame,
    revenue: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """One feature row per account with its stored churn flag as the label."""
    as_of_col = as_date(as_of)
    subs = account_subscription_summary(subscriptions)
    rev = account_revenue(revenue).select("customer_id", "total_revenue", "last_event_date")
    return (
        customers.join(subs, "customer_id", "left")
        .join(rev, "customer_id", "left")
        .select(
            "customer_id",
            "is_churned",
            F.floor(F.datediff(as_of_col, F.col("signup_date")) / 30).cast("int").alias("tenure_months"),
            plan_rank().alias("plan_numeric"),
            F.coalesce("plan_change_count", F.lit(0).cast("long")).alias("plan_change_count"),
            F.coalesce("avg_mrr", F.lit(0.0)).alias("avg_mrr"),
            F.coalesce(F.col("total_revenue").cast("double"), F.lit(0.0)).alias("total_revenue"),
            F.coalesce(F.datediff(as_of_col, F.col("last_event_date")), F.lit(0)).alias(
                "days_since_last_payment"
            ),
        )
    )


def holdout(test_fraction: float = 0.2, seed: int = 42) -> Column:
    """1 for the accounts held out from training, else 0; depends only on the seed and ``customer_id``.

    A 64-bit hash of (seed, id) is mapped to one of a million buckets, so the
    split is the same whatever the row order or partitioning, and adding
    accounts never moves an existing one.
    """
    buckets = 1_000_000
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("customer_id")), F.lit(buckets))
    return (bucket < int(round(test_fraction * buckets))).cast("int")


def split_customers(customers: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded 80/20 holdout split of accounts, as ``is_test``."""
    return customers.select("customer_id", holdout(test_fraction, seed).alias("is_test"))


@dataclass(frozen=True)
class Scaler:
    """Training means and population deviations (0 replaced by 1) per feature."""

    means: dict[str, float]
    scales: dict[str, float]
    n_train: int

    def z(self, feature: str) -> Column:
        return (F.col(feature) - F.lit(self.means[feature])) / F.lit(self.scales[feature])


def fit_scaler(features: DataFrame, is_test: Column | None = None) -> Scaler:
    """Means and population standard deviations over training accounts (``is_test = 0``)."""
    train = features.where((holdout() if is_test is None else is_test) == 0)
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in FEATURES:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    row = train.agg(*aggs).first()
    means = {f: float(row[f"m_{f}"] or 0.0) for f in FEATURES}
    scales = {f: (float(row[f"s_{f}"]) if row[f"s_{f}"] else 1.0) for f in FEATURES}
    return Scaler(means, scales, int(row["n"]))


def standardize(features: DataFrame, scaler: Scaler, is_test: Column | None = None) -> DataFrame:
    """Z-scores of every account's features with the training statistics."""
    return features.select(
        "customer_id",
        "is_churned",
        (holdout() if is_test is None else is_test).alias("is_test"),
        *[scaler.z(f).alias(f"z_{f}") for f in FEATURES],
    )


@dataclass(frozen=True)
class ChurnModel:
    """Fitted logistic model on the z scale, with the scaler it was trained with."""

    scaler: Scaler
    intercept: float
    coefficients: dict[str, float]

    def margin(self) -> Column:
        """b + w . z for rows holding the z columns."""
        out = F.lit(self.intercept)
        for f in FEATURES:
            out = out + F.lit(self.coefficients[f]) * F.col(f"z_{f}")
        return out

    def probability(self) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin()))


def fit_churn_model(
    standardized: DataFrame,
    scaler: Scaler,
    c: float = 1.0,
    max_iter: int = 1000,
    tol: float = 1e-4,
) -> ChurnModel:
    """Fit the L2 logistic regression on the training rows of ``standardized``."""
    z_cols = [f"z_{f}" for f in FEATURES]
    rows = standardized.where(F.col("is_test") == 0).select("is_churned", *z_cols).persist()
    try:
        if rows.select("is_churned").distinct().count() < 2:
            raise ValueError("the churn model needs training accounts that churned and accounts that stayed")
        return _fit_rows(rows, scaler, c, max_iter, tol)
    finally:
        rows.unpersist()


def _fit_rows(rows: DataFrame, scaler: Scaler, c: float, max_iter: int, tol: float) -> ChurnModel:
    z_cols = [f"z_{f}" for f in FEATURES]
    train = (
        VectorAssembler(inputCols=z_cols, outputCol="z")
        .transform(rows)
        .select("z", F.col("is_churned").cast("double").alias("label"))
    )
    lr = LogisticRegression(
        featuresCol="z",
        labelCol="label",
        family="binomial",
        regParam=1.0 / (c * max(scaler.n_train, 1)),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
    )
    fitted = lr.fit(train)
    beta = np.array([fitted.intercept, *fitted.coefficients.toArray()], dtype=float)
    beta = _newton_refine(rows, beta, c)
    return ChurnModel(scaler, float(beta[0]), dict(zip(FEATURES, map(float, beta[1:]))))


def _newton_refine(train: DataFrame, beta: np.ndarray, c: float, max_steps: int = 20) -> np.ndarray:
    """Newton steps on ``0.5 |w|^2 + c * sum(log-loss)`` from ``beta`` (intercept first).

    Each step is one job: every task turns its Arrow batches into the partial
    gradient and Hessian of its rows with NumPy, the partials are summed by a
    plain aggregation, and the driver solves the 7 x 7 system.  The plan is the
    same at every step, so nothing is recompiled.
    """
    k = len(FEATURES) + 1
    names = [f"g{j}" for j in range(k)] + [f"h{i}_{j}" for i in range(k) for j in range(i, k)]
    schema = ", ".join(f"{n} double" for n in names)
    rows = train.select(F.col("is_churned").cast("double").alias("y"), *[f"z_{f}" for f in FEATURES])
    upper = np.triu_indices(k)

    def partials(current: np.ndarray):
        def run(batches):
            g = np.zeros(k)
            h = np.zeros((k, k))
            for pdf in batches:
                arr = pdf.to_numpy(dtype=float)
                x = np.hstack([np.ones((len(arr), 1)), arr[:, 1:]])
                prob = 1.0 / (1.0 + np.exp(-(x @ current)))
                g += x.T @ (prob - arr[:, 0])
                h += x.T @ (x * (prob * (1.0 - prob))[:, None])
            import pandas as pd

            yield pd.DataFrame([np.concatenate([g, h[upper]])], columns=names)

        return run

    for _ in range(max_steps):
        row = rows.mapInPandas(partials(beta.copy()), schema).agg(
            *[F.sum(n).alias(n) for n in names]
        ).first()
        grad = c * np.array([row[f"g{j}"] or 0.0 for j in range(k)])
        hess = np.zeros((k, k))
        hess[upper] = [c * (row[f"h{i}_{j}"] or 0.0) for i in range(k) for j in range(i, k)]
        hess = hess + np.triu(hess, 1).T
        grad[1:] += beta[1:]
        hess[1:, 1:] += np.eye(k - 1)
        step = np.linalg.solve(hess, grad)
        beta = beta - step
        if np.max(np.abs(step)) < 1e-12:
            break
    if not np.max(np.abs(step)) < 1e-9:
        raise RuntimeError(f"the churn model has not converged after {max_steps} Newton steps")
    return beta


def model_coefficients(spark, model: ChurnModel) -> DataFrame:
    """The intercept and the six feature coefficients, on the z scale."""
    rows = [("intercept", model.intercept)] + [(f, model.coefficients[f]) for f in FEATURES]
    return spark.createDataFrame(rows, "term string, coefficient double")


def model_table(spark, model: ChurnModel) -> DataFrame:
    """Everything that makes up the model, one row per term; :func:`read_model` takes it back."""
    rows = [("intercept", model.intercept, None, None, model.scaler.n_train)]
    rows += [(f, model.coefficients[f], model.scaler.means[f], model.scaler.scales[f], None) for f in FEATURES]
    return spark.createDataFrame(rows, "term string, coefficient double, mean double, scale double, n_train long")


def read_model(table: DataFrame) -> ChurnModel:
    rows = {r["term"]: r for r in table.collect()}
    means, scales, coefficients = ({f: rows[f][c] for f in FEATURES} for c in ("mean", "scale", "coefficient"))
    return ChurnModel(Scaler(means, scales, rows["intercept"]["n_train"]), rows["intercept"]["coefficient"], coefficients)


def churn_accuracy(model: ChurnModel, standardized: DataFrame) -> DataFrame:
    """Holdout accounts and the share classified correctly at probability 0.5."""
    test = standardized.where(F.col("is_test") == 1)
    predicted = (model.probability() > 0.5).cast("int")
    return test.agg(
        F.count(F.lit(1)).alias("test_accounts"),
        F.avg((predicted == F.col("is_churned")).cast("double")).alias("accuracy"),
    )


def churn_scores(model: ChurnModel, standardized: DataFrame) -> DataFrame:
    """floor(100 * churn probability) for every account, training and holdout alike."""
    return standardized.select(
        "customer_id", F.floor(model.probability() * 100).cast("int").alias("churn_risk_score")
    )


def risk_band(score: Column, edges: tuple[int, int] = BAND_EDGES, include_lowest: bool = True) -> Column:
    """'Low' up to edges[0], 'Medium' up to edges[1], else 'High'; bins are closed on the right.

    With ``include_lowest`` a score of 0 is 'Low'; without it the lowest bin is
    open at 0 as well, so a score of 0 gets no band (null).
    """
    low = score <= edges[0] if include_lowest else (score > 0) & (score <= edges[0])
    return F.when(low, BANDS[0]).when((score > edges[0]) & (score <= edges[1]), BANDS[1]).when(
        score > edges[1], BANDS[2]
    )


def risk_bands(
    scores: DataFrame, edges: tuple[int, int] = BAND_EDGES, include_lowest: bool = True
) -> DataFrame:
    band = risk_band(F.col("churn_risk_score"), edges, include_lowest)
    return scores.select("customer_id", "churn_risk_score", band.alias("risk_band"))


def risk_band_counts(bands: DataFrame) -> DataFrame:
    """Accounts per band, all three bands listed (0 when empty), largest first."""
    counts = bands.agg(*[F.count_if(F.col("risk_band") == b).alias(b) for b in BANDS])
    rows = F.array(*[F.struct(F.lit(b).alias("risk_band"), F.col(b).alias("customers")) for b in BANDS])
    return counts.select(F.inline(rows)).orderBy(F.desc("customers"), "risk_band")


def value_at_risk(
    customers: DataFrame,
    revenue: DataFrame,
    bands: DataFrame,
    min_ltv: float = 5000.0,
    band: str = "High",
) -> DataFrame:
    """Lifetime revenue against risk; ``needs_outreach`` flags ``band`` accounts worth at least ``min_ltv``."""
    rev = account_revenue(revenue).select("customer_id", "total_revenue")
    outreach = (F.col("risk_band") == band) & (F.col("total_revenue") >= F.lit(min_ltv))
    return (
        customers.select("customer_id", "plan_tier")
        .join(rev, "customer_id", "left")
        .join(bands, "customer_id")
        .select(
            "customer_id",
            "plan_tier",
            "total_revenue",
            "churn_risk_score",
            "risk_band",
            F.coalesce(outreach, F.lit(False)).alias("needs_outreach"),
        )
    )


def churn_risk_by_segment(customers: DataFrame, bands: DataFrame) -> DataFrame:
    """Accounts, mean score and High-band accounts per (plan_tier, industry) as stored."""
    return (
        customers.select("customer_id", "plan_tier", "industry")
        .join(bands, "customer_id")
        .groupBy("plan_tier", "industry")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.avg("churn_risk_score").alias("avg_risk_score"),
            F.count_if(F.col("risk_band") == "High").alias("high_risk_accounts"),
        )
    )


def churn_risk_calibration(model: ChurnModel, standardized: DataFrame, bins: int = 10) -> DataFrame:
    """Observed churn share of holdout accounts per band of predicted probability.

    Probabilities are cut into ``bins`` equal-width bands ([0, 0.1), [0.1, 0.2), ...,
    the last band closed at 1).  A calibrated model shows an observed churn
    share close to the mean probability in every band.  Only bands holding a
    holdout account are listed.
    """
    p = model.probability()
    band = F.least(F.floor(p * bins), F.lit(bins - 1)).cast("int")
    return (
        standardized.where(F.col("is_test") == 1)
        .select(band.alias("probability_bin"), p.alias("p"), F.col("is_churned").cast("double").alias("y"))
        .groupBy("probability_bin")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.avg("p").alias("mean_probability"),
            F.avg("y").alias("observed_churn_rate"),
        )
        .select(
            "probability_bin",
            (F.col("probability_bin") / F.lit(float(bins))).alias("lower"),
            ((F.col("probability_bin") + 1) / F.lit(float(bins))).alias("upper"),
            "accounts",
            "mean_probability",
            "observed_churn_rate",
        )
        .orderBy("probability_bin")
    )
