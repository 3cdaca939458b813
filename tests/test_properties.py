"""Random small journeys: attribution equals a direct computation of the four models.

All rows are generated for the test.
"""

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from cohortwise.operators import attribution
from cohortwise.sources.schemas import CUSTOMERS, MARKETING_TOUCHPOINTS, REVENUE_EVENTS

BASE = dt.date(2024, 3, 1)
TS = dt.datetime(2024, 7, 1)
CHANNELS = ["A", "B", "C", None]

touch = st.tuples(
    st.integers(1, 6),  # account
    st.sampled_from(CHANNELS),
    st.integers(-20, 400),  # days before signup
)
journeys = st.lists(touch, min_size=1, max_size=25)
payments = st.lists(st.tuples(st.integers(1, 6), st.one_of(st.none(), st.integers(-50, 500))), max_size=12)


def expected_models(touches, pays, known):
    revenue = defaultdict(lambda: None)
    paid = set()
    for cid, amount in pays:
        paid.add(cid)
        if amount is not None:
            revenue[cid] = (revenue[cid] or 0) + amount
    by_account = defaultdict(list)
    for tid, (cid, ch, days) in enumerate(touches, start=1):
        by_account[cid].append((BASE - dt.timedelta(days=days), tid, ch, days))
    out = defaultdict(lambda: [0.0, 0.0])
    for cid, ts in by_account.items():
        if cid not in paid:
            continue
        rev = revenue[cid]
        first, last = min(ts), max(ts, key=lambda t: (t[0], t[1]))
        raw = [0.5 ** (t[3] / 7) for t in ts]
        total = sum(raw)
        for t, w in zip(ts, raw):
            weights = {
                "First Touch": 1.0 if t is first else 0.0,
                "Last Touch": 1.0 if t is last else 0.0,
                "Linear": 1.0 / len(ts),
                "Time Decay": w / total,
            }
            if cid not in known:
                # Without a signup date an account takes part in every model but time decay.
                del weights["Time Decay"]
            for model, weight in weights.items():
                cell = out[(model, t[2])]
                cell[0] += weight * (rev if rev is not None else 0.0)
                cell[1] += weight
    return out


@settings(
    max_examples=10,
    deadline=None,
    phases=[Phase.explicit, Phase.reuse, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(journeys, payments)
def test_comparison_matches_direct_computation(spark, touches, pays):
    known = {1, 2, 3, 4, 5}
    customers = spark.createDataFrame(
        [(c, None, None, BASE, "Starter", 0, None) for c in sorted(known)], CUSTOMERS
    )
    rows = [(tid, cid, ch, BASE - dt.timedelta(days=days), None, 0, TS) for tid, (cid, ch, days) in enumerate(touches, start=1)]
    # A copy of the first touch checks that copies count once.
    t_df = spark.createDataFrame(rows + rows[:1], MARKETING_TOUCHPOINTS)
    r_df = spark.createDataFrame(
        [(i, cid, BASE, None if a is None else Decimal(a), "payment", TS) for i, (cid, a) in enumerate(pays, start=1)],
        REVENUE_EVENTS,
    )
    got = {
        (r["attribution_model"], r["channel"]): (r["attributed_revenue"], r["attributed_customers"])
        for r in attribution.attribution_comparison(t_df, customers, r_df, by=()).collect()
    }
    expected = expected_models(touches, pays, known)
    present = {k for k, (rev, weight) in expected.items() if weight > 0}
    assert set(got) == present
    for key in present:
        rev, weight = expected[key]
        g_rev, g_n = got[key]
        assert math.isclose(g_rev or 0.0, rev, rel_tol=1e-9, abs_tol=1e-6)
        assert g_n == (round(weight) if key[0] in ("First Touch", "Last Touch") else math.floor(round(weight, 6)))
