"""Marketing attribution: which channel gets the credit for an account's revenue.

Four models spread each paying account's all-time revenue (the sum of its
non-null payment amounts, refunds included) over its touches:

* ``First Touch``  all credit to the earliest touch (ties: lowest touchpoint_id)
* ``Last Touch``   all credit to the latest touch (ties: highest touchpoint_id)
* ``Linear``       each of the account's n touches gets 1/n
* ``Time Decay``   weight 0.5^(d / half_life) with d = signup_date - touchpoint_date
                   in days, normalised to 1 per account

Only accounts with at least one revenue event take part.  Touch dates are not
checked against signup: a touch after signup has d < 0 and a raw weight above 1.

Exact normalisation.  The normalised decay weight of a touch equals
0.5^((t_last - t) / half_life) / sum over the account, where t_last is the
account's latest touch date: the signup date cancels out.  Every shifted weight
is at most 1 and the largest is exactly 1, so the sum never overflows nor
underflows to zero however far apart the touches are.  ``weight_scale=1``
instead rounds each raw weight 0.5^(d / half_life) to one decimal before
normalising, as fixed-scale database arithmetic does; an account whose touches
all round to 0.0 then has null weights and gives no time-decay credit.

Plan shape.  Raw touches are de-duplicated by key and reduced to one row per
(account, channel, day) with a touch count and the lowest and highest id
(``accounts.touch_cells``); each account's touch count and first and last
touch are aggregated from those cells.  Every step is a map-side combined
aggregate, so an account with millions of touches becomes at most
channels x days rows before any join, and raw touches are shuffled once.
Paying accounts are joined to their revenue (and tier), the cells join that
per-account table on ``customer_id``, and each cell gets its weight under all
four models at once; the account-level decay sum is a window over the
account's cells, bounded by the calendar rather than by the journey length.
One aggregation by channel (and tier) then yields every model, and a
``stack`` turns it into long form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.functions import whole_count
from cohortwise.operators.accounts import account_revenue, journey_ends, touch_cells

FIRST, LAST, LINEAR, DECAY = "First Touch", "Last Touch", "Linear", "Time Decay"
MODELS = (FIRST, LAST, LINEAR, DECAY)


def _decay_raw(half_life_days: float, weight_scale: int | None) -> F.Column:
    """Raw decay weight of a day row, before normalising over the account."""
    if weight_scale is None:
        shift = F.datediff(F.col("last_touch_date"), F.col("touchpoint_date"))
        return F.pow(F.lit(0.5), shift / F.lit(float(half_life_days)))
    d = F.datediff(F.col("signup_date"), F.col("touchpoint_date"))
    return F.round(F.pow(F.lit(0.5), d / F.lit(float(half_life_days))), weight_scale)


def _weighted_cells(
    cells: DataFrame,
    accounts: DataFrame,
    by: Sequence[str],
    half_life_days: float,
    weight_scale: int | None,
) -> DataFrame:
    """Cells of paying accounts with the total weight of their n touches under each model.

    ``w_first`` / ``w_last`` are 1 on the cell holding the account's first /
    last touch (its lowest / highest id is that touch's id), ``w_linear`` is
    n / touch count, and ``w_decay`` the normalised decay weight, null for
    accounts without a signup date (``known`` false) or whose rounded weights
    are all 0.  Touch count, both ends of the journey and the sum of decay
    weights come from windows over the account's cells, which follow the
    ``customer_id`` partitioning of the join.
    """
    account = Window.partitionBy("customer_id")
    rows = cells.select("customer_id", "channel", "touchpoint_date", "n", "lo_id", "hi_id").join(accounts, "customer_id")
    rows = rows.withColumns(
        {
            "touch_count": F.sum("n").over(account),
            "first_id": F.min(F.struct("touchpoint_date", "lo_id")).over(account)["lo_id"],
            "last_id": F.max(F.struct("touchpoint_date", "hi_id")).over(account)["hi_id"],
            "last_touch_date": F.max("touchpoint_date").over(account),
        }
    )
    raw = F.when(F.col("known"), _decay_raw(half_life_days, weight_scale) * F.col("n"))
    return rows.select(
        "customer_id",
        "channel",
        *by,
        "known",
        F.col("total_revenue").cast("double").alias("revenue"),
        (F.col("lo_id") == F.col("first_id")).cast("double").alias("w_first"),
        (F.col("hi_id") == F.col("last_id")).cast("double").alias("w_last"),
        (F.col("n") / F.col("touch_count")).alias("w_linear"),
        F.try_divide(raw, F.sum(raw).over(account)).alias("w_decay"),
    )


def _with_known(
    accounts: DataFrame,
    customers: DataFrame | None,
    by: Sequence[str] = (),
    keep_unknown: bool = False,
) -> DataFrame:
    """Paying accounts flagged ``known`` when present in customers, with signup date and ``by``.

    Accounts missing from customers are kept (``known`` false) only with
    ``keep_unknown``.
    """
    if customers is None:
        return accounts.withColumn("known", F.lit(False)).withColumn("signup_date", F.lit(None).cast("date"))
    known = customers.select("customer_id", "signup_date", *by, F.lit(True).alias("known"))
    return accounts.join(known, "customer_id", "left" if keep_unknown else "inner").withColumn(
        "known", F.coalesce(F.col("known"), F.lit(False))
    )


def _paying_accounts(revenue: DataFrame) -> DataFrame:
    return account_revenue(revenue).select("customer_id", "total_revenue")


def single_touch_attribution(
    touchpoints: DataFrame, customers: DataFrame, revenue: DataFrame
) -> DataFrame:
    """First-touch and last-touch credit per channel, known paying accounts only.

    Each account contributes two (model, channel) pairs to one aggregation.
    """
    journeys = journey_ends(touch_cells(touchpoints, counted=False)).join(_paying_accounts(revenue), "customer_id")
    accounts = journeys.join(customers.select("customer_id"), "customer_id", "left_semi")
    pairs = F.array(
        F.struct(F.lit(FIRST).alias("model"), F.col("first_touch.channel").alias("channel")),
        F.struct(F.lit(LAST).alias("model"), F.col("last_touch.channel").alias("channel")),
    )
    return (
        accounts.select(F.inline(pairs), "total_revenue")
        .groupBy("model", "channel")
        .agg(
            F.count(F.lit(1)).alias("attributed_customers"),
            F.sum("total_revenue").cast("decimal(28,2)").alias("attributed_revenue"),
        )
        .orderBy("model", F.desc("attributed_revenue"))
    )


def linear_attribution(touchpoints: DataFrame, revenue: DataFrame) -> DataFrame:
    """Equal credit to each of a paying account's touches; customers is not read."""
    cells = touch_cells(touchpoints)
    accounts = _with_known(_paying_accounts(revenue), None)
    rows = _weighted_cells(cells, accounts, (), 7.0, None)
    return (
        rows.groupBy("channel")
        .agg(
            F.sum("w_linear").alias("weighted_conversions"),
            F.sum(F.col("w_linear") * F.col("revenue")).alias("attributed_revenue"),
        )
        .orderBy(F.desc("attributed_revenue"))
    )


def _model_totals(
    touchpoints: DataFrame,
    customers: DataFrame,
    revenue: DataFrame,
    by: Sequence[str],
    keep_unknown: bool,
    half_life_days: float,
    weight_scale: int | None,
) -> DataFrame:
    """Per (channel, *by): revenue and weight totals of all four models in one aggregation.

    ``rev_<i>`` / ``w_<i>`` follow the order of :data:`MODELS`; ``decay_rows``
    counts cells with a positive decay weight and ``known_rows`` cells of
    accounts present in customers.
    """
    cells = touch_cells(touchpoints)
    accounts = _with_known(_paying_accounts(revenue), customers, by, keep_unknown)
    rows = _weighted_cells(cells, accounts, by, half_life_days, weight_scale)
    source = {FIRST: "w_first", LAST: "w_last", LINEAR: "w_linear", DECAY: "w_decay"}
    aggs = []
    for i, m in enumerate(MODELS):
        aggs.append(F.sum(F.col(source[m]) * F.col("revenue")).alias(f"rev_{i}"))
        aggs.append(F.sum(source[m]).alias(f"w_{i}"))
    aggs.append(F.count_if(F.col("w_decay") > 0).alias("decay_rows"))
    aggs.append(F.count_if(F.col("known")).alias("known_rows"))
    return rows.groupBy("channel", *by).agg(*aggs)


def time_decay_attribution(
    touchpoints: DataFrame,
    customers: DataFrame,
    revenue: DataFrame,
    half_life_days: float = 7.0,
    weight_scale: int | None = None,
) -> DataFrame:
    """Time-decay credit per channel over known paying accounts.

    ``weight_scale=1`` rounds raw weights to one decimal; a channel whose
    touches all have null weights then keeps its row with null measures.
    """
    decay = MODELS.index(DECAY)
    totals = _model_totals(touchpoints, customers, revenue, (), False, half_life_days, weight_scale)
    return totals.select(
        "channel",
        F.col(f"rev_{decay}").alias("attributed_revenue"),
        whole_count(F.col(f"w_{decay}")).alias("attributed_customers"),
    )


def attribution_comparison(
    touchpoints: DataFrame,
    customers: DataFrame,
    revenue: DataFrame,
    by: Sequence[str] = ("plan_tier",),
    half_life_days: float = 7.0,
    weight_scale: int | None = None,
) -> DataFrame:
    """All four models in long form per channel and ``by`` columns.

    With ``by`` only known accounts count.  With ``by=()`` the first-touch,
    last-touch and linear models also count accounts missing from customers,
    while time decay needs the signup date and so only known accounts.  A
    group appears under a model when it holds a touch with positive weight;
    with rounded decay weights every counted touch keeps its group, even with
    null weights.

    One aggregation computes all four models from the weighted cells, and a
    ``stack`` turns its columns into rows, so touches are read and shuffled
    once whatever the number of models.
    """
    by = list(by)
    totals = _model_totals(
        touchpoints, customers, revenue, by, not by, half_life_days, weight_scale
    )
    first, last, linear, decay = (MODELS.index(m) for m in MODELS)
    present = {
        FIRST: F.col(f"w_{first}") > 0,
        LAST: F.col(f"w_{last}") > 0,
        LINEAR: F.lit(True),
        DECAY: (F.col("known_rows") if weight_scale is not None else F.col("decay_rows")) > 0,
    }
    customers_col = {
        FIRST: F.col(f"w_{first}").cast("long"),
        LAST: F.col(f"w_{last}").cast("long"),
        LINEAR: whole_count(F.col(f"w_{linear}")),
        DECAY: whole_count(F.col(f"w_{decay}")),
    }
    stacked = F.array(
        *[
            F.struct(
                F.lit(m).alias("attribution_model"),
                F.col(f"rev_{i}").alias("attributed_revenue"),
                customers_col[m].alias("attributed_customers"),
                present[m].alias("present"),
            )
            for i, m in enumerate(MODELS)
        ]
    )
    return (
        totals.select("channel", *by, F.inline(stacked))
        .where("present")
        .select("attribution_model", "channel", *by, "attributed_revenue", "attributed_customers")
    )


def attribution_matrix(comparison: DataFrame) -> DataFrame:
    """Pivot a by-channel comparison: one revenue column per model."""
    names = {FIRST: "first_touch", LAST: "last_touch", LINEAR: "linear", DECAY: "time_decay"}
    wide = (
        comparison.groupBy("channel")
        .pivot("attribution_model", list(MODELS))
        .agg(F.first("attributed_revenue"))
    )
    return wide.select("channel", *[F.col(f"`{m}`").alias(names[m]) for m in MODELS])
