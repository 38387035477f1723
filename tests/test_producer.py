"""The generator: ranges, determinism across partitionings, failure rate."""

import re
from collections import Counter

import pyarrow.parquet as pq

from ordervet.functions import avro
from ordervet.plans.producer import generate_orders, order_messages, order_producer_from_log_job
from tests import plain_codecs as ref
from tests.conftest import data_dir

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


def test_generated_orders(spark):
    rows = generate_orders(spark, n=20000, seed=7).collect()
    again = generate_orders(spark, n=20000, seed=7).repartition(3).collect()
    assert sorted(rows) == sorted(again)
    ids = {r.id for r in rows} | {r.customerId for r in rows}
    assert len(ids) == 40000 and all(UUID.match(i) for i in ids)
    assert {r.state for r in rows} == {"Created"}
    assert {r.product for r in rows} == {"Jumpers", "Underpants", "Stockings"}
    assert {r.quantity for r in rows} == {1, 2, 3}
    assert all(0 <= r.price <= 999 and r.price == int(r.price) for r in rows)
    fail = sum(r.quantity * r.price >= 1000 for r in rows) / len(rows)
    assert abs(fail - 0.3887) < 0.02


def test_messages_decode(spark):
    folder = data_dir("sf0.001")
    reg_rows = pq.read_table(f"{folder}/schema_registry.parquet").to_pylist()
    reg = {r["schema_id"]: (r["subject"], r["schema_json"]) for r in reg_rows}
    schemas_ = [avro.parse_schema(r["schema_id"], r["subject"], r["version"], r["schema_json"])
                for r in reg_rows]
    orders = generate_orders(spark, n=10, seed=1)
    for r, o in zip(order_messages(orders, schemas_).collect(), orders.collect()):
        fields, reason = ref.decode_framed(r.value, reg, "orders-value")
        assert reason is None and fields["id"] == o.id and bytes(r.key) == o.id.encode()


def test_one_demo_order_for_each_position_of_the_log(spark):
    folder = data_dir("odd")
    reg = {r["schema_id"]: (r["subject"], r["schema_json"])
           for r in pq.read_table(f"{folder}/schema_registry.parquet").to_pylist()}
    rows = order_producer_from_log_job(spark, folder, seed=3).collect()
    seqs = set(pq.read_table(f"{folder}/order_events.parquet").column("seq").to_pylist())
    assert len(rows) == len(seqs) and {r.seq for r in rows} == seqs
    orders = [ref.decode_framed(r.value, reg, "orders-value")[0] for r in rows]
    assert len({o[f] for o in orders for f in ("id", "customerId")}) == 2 * len(rows)
    slack = 3 / len(rows) ** 0.5
    for field in ("product", "quantity"):
        assert all(abs(n / len(rows) - 1 / 3) <= slack for n in Counter(o[field] for o in orders).values())
    assert abs(sum(o["price"] for o in orders) / len(rows) - 499.5) <= 2000 / len(rows) ** 0.5
