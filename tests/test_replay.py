"""The distributed replay equals a one-pass Python replay of the whole log."""

import bisect
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordervet import schemas
from ordervet.operators.clock import stream_clock
from ordervet.operators.orders import created_orders
from ordervet.operators.replay import IN_ONE_TASK, judge_arrivals, late_order_replay
from ordervet.operators.sessions import crowded_groups, session_table
from ordervet.plans import reports
from ordervet.plans.fraud import judged_orders
from ordervet.streaming import batches, tables
from tests.conftest import data_dir

GAP = 3600 * 1_000_000


def brute_force(rows, batch_of=None, changes=None):
    """One pass over the log; with ``batch_of``, as a stream of micro-batches sees it.

    Changes to the session table are added to the list ``changes``, if given.

    A stream knows other customers' event times from earlier micro-batches only.
    """
    orders = [r for r in rows if r["state"] == "Created" and r["customerId"] is not None
              and r["ts"] is not None and r["price"] is not None]
    orders.sort(key=lambda r: r["seq"])
    clock, clocks, latest = None, {}, {}
    open_sessions = {}
    out = []
    for r in orders:
        us = round(r["ts"].timestamp() * 1_000_000)
        if batch_of is None:
            clock = us if clock is None else max(clock, us)
        else:
            batch, key = batch_of(r["seq"]), r["customerId"]
            clocks[key] = clock = max([us, clocks.get(key, us), *(v for b, v in latest.items() if b < batch)])
            latest[batch] = max(us, latest.get(batch, us))
        close = clock - GAP
        sessions = [s for s in open_sessions.get(r["customerId"], []) if s[1] >= close]
        found = [s for s in sessions if s[1] >= us - GAP and s[0] <= us + GAP]
        m_end = max([us] + [s[1] for s in found])
        if m_end < close:
            out.append((r["seq"], r["id"], False, None, None))
            open_sessions[r["customerId"]] = sessions
            continue
        m_start = min([us] + [s[0] for s in found])
        total = sum(s[2] for s in sorted(found)) + r["quantity"] * r["price"]
        if changes is not None:
            changes += [(r["customerId"], r["seq"], *s[:2], "tombstone", None, None) for s in found
                        if s[:2] != (m_start, m_end)]
            changes.append((r["customerId"], r["seq"], m_start, m_end, "upsert", r["id"], total))
        sessions = [s for s in sessions if s not in found] + [(m_start, m_end, total)]
        open_sessions[r["customerId"]] = sessions
        verdict = None if total != total else ("Fail" if total >= 1000 else "Pass")
        out.append((r["seq"], r["id"], True, total, verdict))
    return out


def norm(rows):
    return sorted((s, i, a, None if t is None else ("nan" if t != t else round(t, 6)), v)
                  for s, i, a, t, v in rows)


def late_orders(seed, n=400, customers=3):
    """Made-up orders: one customer has most of them, and many arrive hours late."""
    pick = random.Random(seed)
    now, rows = datetime(2024, 1, 1, tzinfo=timezone.utc), []
    for seq in range(n):
        now += timedelta(minutes=pick.choice([0, 1, 20, 45, 80]) if pick.random() < 0.4 else 2)
        late = timedelta(minutes=pick.choice([0, 0, 0, 30, 60, 61, 119, 200]))
        row = {"id": f"o{seq}", "customerId": f"c{min(pick.randrange(9), customers)}", "state": "Created",
               "product": "Jumpers", "quantity": 1, "price": pick.choice([100.0, 250.5, 33.1, -80.0]),
               "ts": now - late, "seq": seq * 40_000}
        rows += [row] * pick.choice([1, 1, 1, 2])
    return rows


def frame(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in schemas.ORDER_EVENT) for r in rows], schemas.ORDER_EVENT)


def test_made_up_late_orders_equal_brute_force(spark):
    rows = [r | {"seq": r["seq"] + seed} for seed in range(4) for r in late_orders(seed)]
    got = late_order_replay(frame(spark, rows)).collect()
    assert norm(map(tuple, got)) == norm(brute_force(rows))
    assert 0 < sum(not r.accepted for r in got) < 0.8 * len(got)


def test_stream_of_micro_batches_equals_brute_force(spark, tmp_path):
    """Also after a stop, and if a finished micro-batch is judged again."""
    rows = late_orders(7)
    cuts = [0, 130 * 40_000, 140 * 40_000, 300 * 40_000, 400 * 40_000]
    batches.hand_over(spark, f"{tmp_path}/out")
    for a, b in zip(cuts, cuts[1:]):
        frame(spark, [r for r in rows if a <= r["seq"] < b]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(schemas.ORDER_EVENT).parquet(f"{tmp_path}/in")
        batches.judge_stream(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    done = batches.committed(spark, f"{tmp_path}/out").where("batch = 1").first()
    batches.commit(spark, f"{tmp_path}/out", *done)
    want = brute_force(rows, lambda seq: bisect.bisect(cuts, seq))
    assert norm(map(tuple, batches.stream_verdicts(spark, f"{tmp_path}/out").collect())) == norm(want)
    dropped = batches.committed(spark, f"{tmp_path}/out").agg({"dropped": "sum"}).first()[0]
    assert dropped == sum(not row[2] for row in want) > 0


def test_session_changes_of_a_stream_equal_brute_force(spark, tmp_path):
    rows, cuts, want = late_orders(9), [0, 90 * 40_000, 250 * 40_000, 400 * 40_000], []
    batches.hand_over(spark, f"{tmp_path}/out")
    for a, b in zip(cuts, cuts[1:]):
        frame(spark, [r for r in rows if a <= r["seq"] < b]).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(schemas.ORDER_EVENT).parquet(f"{tmp_path}/in")
        batches.judge_stream(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint", changes=True).awaitTermination()
    brute_force(rows, lambda seq: bisect.bisect(cuts, seq), want)
    got = batches.stream_changes(spark, f"{tmp_path}/out").selectExpr(
        "customerId", "seq", "unix_micros(session_start)", "unix_micros(session_end)", "op", "orderId", "total")
    assert {"upsert", "tombstone"} == {w[4] for w in want}
    assert Counter((*r[:6], r[6] and round(r[6], 6)) for r in got.collect()) == Counter(
        (*w[:6], w[6] and round(w[6], 6)) for w in want)


@pytest.mark.parametrize("cut", [[3], [1, 1, 1], [2, 1]])
def test_closed_sessions_are_final_in_any_micro_batch(spark, tmp_path, cut):
    # Made-up orders: the last one is late and reaches back to the first, closed one.
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    orders = [{"id": i, "customerId": "x", "state": "Created", "product": "Jumpers", "quantity": 1, "price": price,
               "ts": start + timedelta(minutes=at), "seq": seq}
              for seq, (i, at, price) in enumerate([("a", 0, 600.0), ("b", 90, 100.0), ("c", 50, 350.0)])]
    batches.hand_over(spark, f"{tmp_path}/out")
    for batch_id, n in enumerate(cut):
        batches.judge_batch(frame(spark, orders[:n]), batch_id, f"{tmp_path}/out")
        orders = orders[n:]
    got = batches.stream_verdicts(spark, f"{tmp_path}/out").orderBy("seq").collect()
    assert [(r.orderId, r.total, r.validationResult) for r in got] == [
        ("a", 600.0, "Pass"), ("b", 100.0, "Pass"), ("c", 450.0, "Pass")]


@pytest.mark.parametrize("seed", [10, 11])
def test_session_table_over_a_stream_equals_the_batch_table(spark, tmp_path, seed):
    """Also if it starts from history, and late orders bridge stored sessions."""
    rows = late_orders(seed)
    cuts = [0, 90 * 40_000, 250 * 40_000, 400 * 40_000]
    parts = [frame(spark, [r for r in rows if a <= r["seq"] < b]) for a, b in zip(cuts, cuts[1:])]
    tables.start_session_table(parts[0], f"{tmp_path}/out")
    for part in parts[1:]:
        part.write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(schemas.ORDER_EVENT).parquet(f"{tmp_path}/in")
        tables.session_table_stream(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    want = session_table(created_orders(frame(spark, rows))).select(*tables.TABLE_COLUMNS)
    got, want = (sorted((*r[:4], round(r.total, 6), r.last_order) for r in t.collect())
                 for t in (tables.read_session_table(spark, f"{tmp_path}/out"), want))
    assert got == want and len(got) > 3


def drift_by_brute_force(spark, rows):
    places = {seq: i for i, seq in enumerate(sorted({r["seq"] for r in rows}))}
    batch = Counter((r.seq, r.validationResult) for r in judged_orders(frame(spark, rows)).collect())
    want = set()
    for k in (1, 6, 30):
        stream = Counter((r[0], r[4]) for r in brute_force(rows, lambda seq: places[seq] * k // len(places)))
        for seq in places:
            counts = [x[seq, v] for x in (batch, stream) for v in ("Fail", "Pass")]
            if counts[:2] != counts[2:]:
                want.add((k, seq, f"o{seq // 40_000}", *counts, stream[seq, None]))
    return want


@pytest.mark.parametrize("in_one_task", [IN_ONE_TASK, 300])
def test_drift_of_streams_equals_brute_force(spark, monkeypatch, in_one_task):
    """With 300, the customer with most orders is split over tasks."""
    monkeypatch.setattr(reports, "crowded_groups", lambda orders: crowded_groups(orders, in_one_task=in_one_task))
    rows = late_orders(8)
    want = drift_by_brute_force(spark, rows)
    assert want and {tuple(r) for r in reports.stream_vs_batch_drift(frame(spark, rows)).collect()} == want


def test_drift_of_streams_with_rows_that_are_no_orders(spark):
    """They take up positions, but get no verdict. A log without rows has no drift."""
    rows = late_orders(14)
    for i, change in enumerate([{"customerId": None}, {"ts": None}, {"price": None}, {"state": "Shipped"}]):
        rows = [r | change if r["seq"] // 40_000 % 23 == i else r for r in rows]
    want = drift_by_brute_force(spark, rows)
    assert want and {tuple(r) for r in reports.stream_vs_batch_drift(frame(spark, rows)).collect()} == want
    assert reports.stream_vs_batch_drift(frame(spark, [])).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_matches_brute_force(spark, scale):
    folder = data_dir(scale)
    rows = pq.read_table(f"{folder}/order_events.parquet").to_pylist()
    want = norm(brute_force(rows))
    got = norm(tuple(r) for r in reports.late_order_replay_job(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("in_one_task", [IN_ONE_TASK, 300, 0])
def test_customers_judged_whole_or_split_equal_brute_force(spark, in_one_task):
    """With 300, only the customer with most orders is split."""
    rows = late_orders(12)
    orders = created_orders(frame(spark, rows)).withColumn("us", F.unix_micros("ts"))
    orders = orders.join(stream_clock(orders).select("seq", "clock_us"), "seq")
    got = judge_arrivals(orders, in_one_task=in_one_task).select("seq", "orderId", "accepted", "total", "validationResult")
    assert norm(map(tuple, got.collect())) == norm(brute_force(rows))


def test_sessions_without_very_late_orders_are_judged_in_one_shuffle(spark):
    """Customers' orders are not shuffled again for running totals."""
    rows = [r for r in late_orders(13) if r["seq"] % 7]
    orders = created_orders(frame(spark, rows)).withColumn("us", F.unix_micros("ts")).withColumn("clock_us", F.col("us"))
    plan = judge_arrivals(orders)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 4
