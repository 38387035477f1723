"""Hand-built orders covering the session and verdict edge cases."""

import random
from datetime import datetime, timedelta, timezone
from itertools import accumulate

import pytest

from ordervet import schemas
from ordervet.operators.changelog import apply_changelog, session_changelog
from ordervet.operators.orders import created_orders
from ordervet.operators.routing import branch_by_limit, branch_verdicts, split_branches
from ordervet.operators.sessions import IN_ONE_TASK, SCAN_COLUMNS, crowded_groups, session_scan
from ordervet.plans import fraud, reports

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
NAN = float("nan")

# (id, customer, state, time offset, quantity, price, expected verdict)
CASES = [
    ("a1", "A", "Created", timedelta(0), 1, 999.0, "Pass"),
    ("b1", "B", "Created", timedelta(0), 2, 500.0, "Fail"),            # limit is inclusive
    ("c1", "C", "Created", timedelta(0), 1, 400.0, "Pass"),
    ("c2", "C", "Created", timedelta(minutes=50), 2, 200.0, "Pass"),
    ("c3", "C", "Created", timedelta(minutes=100), 1, 200.0, "Fail"),  # session outlasts the gap
    ("c4", "C", "Created", timedelta(minutes=110), 1, 1.0, "Fail"),    # failed orders still count
    ("d1", "D", "Created", timedelta(0), 1, 600.0, "Pass"),
    ("d2", "D", "Created", timedelta(hours=1), 1, 600.0, "Fail"),      # exactly the gap stays in
    ("e1", "E", "Created", timedelta(0), 1, 600.0, "Pass"),
    ("e2", "E", "Created", timedelta(hours=1, milliseconds=1), 1, 600.0, "Pass"),
    ("f1", "F", "Created", timedelta(0), 1, 600.0, "Pass"),
    ("f2", "F", "Shipped", timedelta(minutes=50), 1, 900.0, None),     # other states ignored
    ("f3", "F", "Created", timedelta(minutes=100), 1, 600.0, "Pass"),  # f2 does not bridge
    ("g1", "G", "Created", timedelta(0), 1, 600.0, "Pass"),
    ("g2", "G", "Created", timedelta(0), 1, 600.0, "Fail"),            # tie broken by seq
    ("h1", "H", "Created", timedelta(0), 1, 1200.0, "Fail"),
    ("h2", "H", "Created", timedelta(minutes=1), 1, -500.0, "Pass"),   # negative value
    ("i1", "I", "Created", timedelta(0), 1, 100.0, "Pass"),
    ("i2", "I", "Created", timedelta(minutes=1), 1, NAN, None),        # NaN gets no verdict
    ("i3", "I", "Created", timedelta(minutes=2), 1, 100.0, None),      # and persists
    ("j1", "J", "Created", timedelta(0), 1, 600.0, "Pass"),
    ("j1", "J", "Created", timedelta(minutes=1), 1, 600.0, "Fail"),    # repeated id counts twice
    ("k1", " K", "Created", timedelta(0), 1, 600.0, "Pass"),           # padded id is its own customer
    ("k2", "K", "Created", timedelta(0), 1, 600.0, "Pass"),
    ("m1", None, "Created", timedelta(0), 1, 600.0, None),             # missing customer
    ("n1", "N", "created", timedelta(0), 1, 600.0, None),              # state is case-sensitive
]


@pytest.fixture(scope="module")
def events(spark):
    rows = [(i, c, s, "Jumpers", q, p, T0 + dt, seq)
            for seq, (i, c, s, dt, q, p, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, schemas.ORDER_EVENT)


def test_verdicts(events):
    got = sorted((r.orderId, r.validationResult) for r in fraud.fraud_check(events).collect())
    want = sorted((c[0], c[6]) for c in CASES if c[6] is not None)
    assert got == want


def test_branches_join_to_the_same_verdicts(events):
    branches = split_branches(branch_by_limit(session_scan(created_orders(events))))
    got = branch_verdicts(branches | {"other": branches["limit-above"]})
    assert sorted(got.collect()) == sorted(fraud.fraud_check(events).collect())


@pytest.mark.parametrize("bucket", [timedelta(minutes=1), timedelta(seconds=7),
                                    timedelta(hours=1)])
def test_bucket_width_does_not_change_results(events, bucket):
    scanned = session_scan(created_orders(events), bucket=bucket)
    base = session_scan(created_orders(events))
    cols = ["seq", "session_no", "session_start", "session_end", "order_no"]
    assert sorted(scanned.select(*cols).collect()) == sorted(base.select(*cols).collect())


@pytest.mark.parametrize("in_one_task,split", [(IN_ONE_TASK, 0), (6, 1), (0, 12)])
def test_customers_scanned_whole_equal_those_in_buckets(events, in_one_task, split):
    """Also with copies of every order; with 6, only customer C is split."""
    orders = created_orders(events.union(events))
    crowded = crowded_groups(orders, in_one_task=in_one_task)
    assert len(crowded) == split
    got, want = session_scan(orders, crowded=crowded), session_scan(orders)
    assert sorted(map(str, got.select("seq", "id", *SCAN_COLUMNS).collect())) == sorted(
        map(str, want.select("seq", "id", *SCAN_COLUMNS).collect()))


def test_gap_sweep_is_the_same_if_customers_are_split(events, monkeypatch):
    whole = reports.session_gap_sweep(events).collect()
    monkeypatch.setattr(reports, "crowded_groups", lambda orders: crowded_groups(orders, in_one_task=3))
    assert reports.session_gap_sweep(events).collect() == whole
    # Customers C and D order within the gaps of 60 and 120 minutes, E and F only within the longer one.
    assert [r.sessions for r in whole if r.gap_minutes in (60, 120)] == [14, 12]


@pytest.mark.parametrize("bucket", [1, 7, 60, 3600])
def test_totals_at_the_limit_are_sums_in_order(spark, bucket):
    # Made-up amounts with cents, whose sum depends on the order of addition.
    pick = random.Random(7)
    sessions = [[(0, 89.05), (70, 374.03), (80, 536.92)]]
    for _ in range(60):
        parts = [round(pick.uniform(0, 300), 2) for _ in range(pick.randint(3, 9))]
        sessions.append([(pick.choice([0, 5, 61, 400]) * i, v) for i, v in enumerate([*parts, round(1000 - sum(parts), 2), 0.01, -0.01])])
    rows = [(f"{c}-{i}", str(c), "Created", "Jumpers", 1, v, T0 + timedelta(seconds=s), i)
            for c, orders in enumerate(sessions) for i, (s, v) in enumerate(orders)]
    scanned = session_scan(created_orders(spark.createDataFrame(rows, schemas.ORDER_EVENT)), bucket=timedelta(seconds=bucket))
    want = {}
    for c, orders in enumerate(sessions):
        order = sorted(range(len(orders)), key=lambda i: (orders[i][0], i))
        want |= {f"{c}-{i}": total >= 1000 for i, total in zip(order, accumulate(orders[i][1] for i in order))}
    assert {r.id: r.total >= 1000 for r in scanned.collect()} == want
    assert want["0-2"]


def test_changelog(events):
    scanned = session_scan(created_orders(events), changes=True)
    changes = session_changelog(scanned).where("customerId in ('D', 'G')").collect()
    base = T0.replace(tzinfo=None)
    d = [(r.change_no, r.op, r.session_start - base, r.session_end - base, r.orderId,
          r.total)
         for r in sorted(changes, key=lambda r: r.change_no) if r.customerId == "D"]
    hour = timedelta(hours=1)
    zero = timedelta(0)
    assert d == [(1, "upsert", zero, zero, "d1", 600.0),
                 (2, "tombstone", zero, zero, None, None),
                 (3, "upsert", zero, hour, "d2", 1200.0)]
    g = [(r.change_no, r.op, r.orderId, r.total)
         for r in sorted(changes, key=lambda r: r.change_no) if r.customerId == "G"]
    assert g == [(1, "upsert", "g1", 600.0), (2, "upsert", "g2", 1200.0)]


def test_changelog_restores_session_table(events):
    scanned = session_scan(created_orders(events), changes=True)
    changes = session_changelog(scanned)
    whole = apply_changelog(changes).drop("change_no")
    first = apply_changelog(changes.where("change_no <= 2"))
    resumed = apply_changelog(changes.where("change_no > 2"), table=first).drop("change_no")
    assert sorted(map(str, whole.collect())) == sorted(map(str, resumed.collect()))
    sessions = scanned.where("opens").count()
    assert whole.count() == sessions
