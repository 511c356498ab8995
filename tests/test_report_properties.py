"""Property test: the report equals a brute-force exact computation on random snapshots."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from builders import snapshot_rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from idlefunds.plans.report import inactivity_report

DAY = dt.date(2022, 5, 29)
LABELS = ((-1, 90, "A. Ativos 90 dias"), (91, 180, "B. 91-180 dias inativos"), (181, 360, "C. 181-360 dias inativos"))


def band(days):
    if days is None:
        return None
    for lo, hi, label in LABELS:
        if lo <= days <= hi:
            return label
    return "D. 361+ dias inativos" if days > 360 else None


def brute_force(rows):
    groups = {}
    for fox_id, date, last_tx, days, balance in rows:
        if date != DAY or last_tx is None:
            continue
        g = groups.setdefault(band(days), [0, 0, None])
        balance = None if balance is None else Decimal(balance)
        if fox_id is not None:
            g[0] += 1
            if balance is not None and balance > 0:
                g[1] += 1
        if balance is not None:
            g[2] = balance if g[2] is None else g[2] + balance
    out = {}
    for label, (users, funded, total) in groups.items():
        whole = None if total is None else int(total.quantize(Decimal("1"), rounding=ROUND_HALF_UP))
        ratio = None
        if total is not None and funded:
            ratio = (total / funded).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        out[label] = (users, funded, whole, ratio)
    return out


cents = st.one_of(st.none(), st.integers(-10**9, 10**9).map(lambda c: str(Decimal(c).scaleb(-2))))
row = st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),
    st.sampled_from([DAY, DAY, DAY, dt.date(2022, 5, 28), None]),
    st.sampled_from([dt.datetime(2022, 5, 1), None, dt.datetime(2021, 1, 1)]),
    st.one_of(st.none(), st.integers(-4, 800), st.sampled_from([-1, 90, 91, 180, 181, 360, 361])),
    cents,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, max_size=25), parts=st.integers(1, 5))
def test_report_matches_brute_force(spark, rows, parts):
    df = snapshot_rows(spark, rows).repartition(parts)
    got = {r[0]: tuple(r[1:]) for r in inactivity_report(df, DAY, total_type="bigint", on_zero="null").collect()}
    assert got == brute_force(rows)
    for users, funded, _, _ in got.values():
        assert 0 <= funded <= users
