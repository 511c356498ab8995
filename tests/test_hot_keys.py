"""Hot keys: one account holding a large share of the ledger and one transaction replayed many times.

Results must equal a plain-Python count over the same rows, and the plans
must reduce each hot group inside every task before the shuffle (partial
group limit for version resolution, partial aggregates for the totals).
"""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from idlefunds.operators.dedup import final_ledger_versions
from idlefunds.operators.ledger import last_activity, posted_ledger
from idlefunds.plans.ledger_jobs import daily_totals
from idlefunds.sources import schemas

T = dt.datetime
SETTLEMENT = 1
REPLAYED = 999_999


def hot_ledger_rows():
    # Made-up ledger: a settlement account on about 40% of transactions, one
    # transaction replayed 600 times after its pending version, and NULL ids.
    rng = random.Random(7)
    rows = []
    for tx in range(1, 1501):
        account = SETTLEMENT if rng.random() < 0.4 else rng.randint(2, 60)
        if tx % 97 == 0:
            account = None
        created = T(2022, 5, rng.randint(1, 31), rng.randint(0, 23))
        amount = Decimal(rng.randint(-5000, 9000)) / 100
        kind = rng.choice(["deposit", "withdrawal", "fee"])
        ingested = created + dt.timedelta(minutes=rng.randint(1, 3000))
        rows.append((tx, account, created, amount, kind, "pending", "app", "made up", created))
        final = rng.choice(["posted", "posted", "posted", "failed"])
        rows.append((tx, account, created, amount, kind, final, "app", "made up", ingested))
    created = T(2022, 5, 20, 12)
    rows.append((REPLAYED, SETTLEMENT, created, Decimal("12.34"), "deposit", "pending", "app", "made up", created))
    replay = (REPLAYED, SETTLEMENT, created, Decimal("12.34"), "deposit", "posted", "app", "made up", T(2022, 5, 21))
    rows.extend([replay] * 600)
    rng.shuffle(rows)
    return rows


def brute_force_final(rows):
    best = {}
    for r in rows:
        key = (r[8], r[5] != "pending", r[5])
        if r[0] not in best or key > best[r[0]][0]:
            best[r[0]] = (key, r)
    return [r for _, r in best.values()]


def ledger(spark):
    return spark.createDataFrame(hot_ledger_rows(), schemas.LEDGER).repartition(6)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_final_versions_and_totals_match_brute_force(spark):
    rows = hot_ledger_rows()
    final = brute_force_final(rows)
    posted = [r for r in final if r[5] == "posted" and r[1] is not None and r[3] is not None]

    got_final = final_ledger_versions(ledger(spark))
    assert sorted((r["transaction_id"], r["status"]) for r in got_final.collect()) == sorted(
        (r[0], r[5]) for r in final
    )

    expected = defaultdict(lambda: [0, set(), Decimal("0.00"), Decimal("0.00")])
    for r in posted:
        e = expected[(r[2].date(), r[4])]
        e[0] += 1
        e[1].add(r[1])
        e[2 if r[3] > 0 else 3] += r[3] if r[3] != 0 else 0
    got = {
        (r["created_date"], r["transaction_type"]): (r["transactions"], r["accounts"], r["credit_total"], r["debit_total"])
        for r in daily_totals(posted_ledger(final_ledger_versions(ledger(spark)))).collect()
    }
    assert got == {k: (v[0], len(v[1]), v[2], v[3]) for k, v in expected.items()}

    activity = {r["fox_id"]: (r["last_transaction_at"], r["posted_count"]) for r in
                last_activity(posted_ledger(final_ledger_versions(ledger(spark))), "2022-05-31").collect()}
    by_account = defaultdict(list)
    for r in posted:
        by_account[r[1]].append(r[2])
    assert activity == {a: (max(ts), len(ts)) for a, ts in by_account.items()}
    assert activity[SETTLEMENT][1] > 400


def operator_under(plan, exchange_prefix):
    """The operator printed directly below the first exchange starting with ``exchange_prefix``."""
    lines = [line.strip().lstrip("+- ") for line in plan.splitlines()]
    at = next(i for i, line in enumerate(lines) if line.startswith(exchange_prefix))
    return lines[at + 1]


def test_hot_groups_shrink_inside_each_task_before_the_shuffle(spark):
    versions = plan_text(final_ledger_versions(ledger(spark)))
    below = operator_under(versions, "Exchange hashpartitioning(transaction_id")
    assert below.startswith("WindowGroupLimit") and below.endswith("Partial")

    activity = plan_text(last_activity(posted_ledger(final_ledger_versions(ledger(spark))), "2022-05-31"))
    below = operator_under(activity, "Exchange hashpartitioning(fox_id")
    assert below.startswith("HashAggregate") and "partial_max" in below and "partial_count" in below
