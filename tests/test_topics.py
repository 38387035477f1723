"""Topic jobs checked message by message against plain-Python codecs."""

import json
import math
import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from ordervet import schemas
from ordervet.functions import avro
from ordervet.plans import topics
from tests import plain_codecs as ref
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def registry(folder):
    t = pq.read_table(f"{folder}/schema_registry.parquet").to_pylist()
    return {r["schema_id"]: (r["subject"], r["schema_json"]) for r in t}


def messages(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def same_float(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


@pytest.mark.parametrize("scale", SCALES)
def test_order_topic_ingest(spark, scale):
    folder = data_dir(scale)
    reg = registry(folder)
    want = {}
    for m in messages(folder, "order_records"):
        fields, reason = ref.decode_framed(m["value"], reg, "orders-value")
        if reason is None:
            want[(m["partition"], m["offset"])] = fields
    got = {(r.partition, r.offset): r for r in topics.order_topic_ingest_job(spark, folder).collect()}
    assert set(got) == set(want)
    for k, fields in want.items():
        row = got[k]
        for f in ["id", "customerId", "state", "product", "quantity"]:
            assert getattr(row, f) == fields[f], (k, f)
        assert same_float(row.price, fields["price"]), k


@pytest.mark.parametrize("scale", SCALES)
def test_decode_rejects_report(spark, scale):
    folder = data_dir(scale)
    reg = registry(folder)
    want = {}
    for name, subject in [("order_records", "orders-value"),
                          ("validation_records", "order-validations-value")]:
        for m in messages(folder, name):
            _, reason = ref.decode_framed(m["value"], reg, subject)
            if reason:
                want[(name, reason)] = want.get((name, reason), 0) + 1
    for m in messages(folder, "order_json"):
        _, reason = ref.json_reason(m["value"])
        if reason:
            want[("order_json", reason)] = want.get(("order_json", reason), 0) + 1
    got = {(r.source, r.reason): r.messages
           for r in topics.decode_rejects_report_job(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_json_topic_ingest(spark, scale):
    folder = data_dir(scale)
    want = {}
    for m in messages(folder, "order_json"):
        fields, reason = ref.json_reason(m["value"])
        if reason is None:
            want[(m["partition"], m["offset"])] = fields
    got = {(r.partition, r.offset): r for r in topics.json_topic_ingest_job(spark, folder).collect()}
    assert set(got) == set(want)
    for k, fields in want.items():
        for f in ["id", "customerId", "state", "product", "quantity"]:
            assert getattr(got[k], f) == fields[f], (k, f)
        assert same_float(got[k].price, fields["price"])


@pytest.mark.parametrize("scale", SCALES)
def test_validation_consumer(spark, scale):
    folder = data_dir(scale)
    reg = registry(folder)
    want = {}
    for m in messages(folder, "validation_records"):
        fields, reason = ref.decode_framed(m["value"], reg, "order-validations-value")
        if reason is None:
            key = "null" if m["key"] is None else bytes(m["key"]).decode("utf-8", "replace")
            want[(m["partition"], m["offset"])] = (
                f"{key} -> OrderValidation({fields['orderId']},{fields['checkType']},"
                f"{fields['validationResult']})")
    got = {(r.partition, r.offset): r.line
           for r in topics.validation_consumer_job(spark, folder).collect()}
    assert got == want


def test_transcode_round_trip(spark):
    folder = data_dir("sf0.01")
    reg = registry(folder)
    decoded = {}
    for m in messages(folder, "order_records"):
        fields, reason = ref.decode_framed(m["value"], reg, "orders-value")
        if reason is None and math.isfinite(fields["price"]):
            decoded[(m["partition"], m["offset"])] = fields
    got = topics.transcode_job(spark, folder).collect()
    assert {(r.partition, r.offset) for r in got} == set(decoded)
    for r in got:
        want = decoded[(r.partition, r.offset)]
        text = bytes(r.value).decode("utf-8")
        assert json.loads(text) == want
        assert text == ('{"id":' + json.dumps(want["id"], ensure_ascii=False)
                        + ',"customerId":' + json.dumps(want["customerId"], ensure_ascii=False)
                        + f',"state":"{want["state"]}","product":"{want["product"]}"'
                        + f',"quantity":{want["quantity"]},"price":'
                        + ref.shortest_decimal(want["price"]) + "}")


def test_json_to_avro(spark):
    folder = data_dir("sf0.01")
    reg = registry(folder)
    spec = ref.flat_spec(reg[1][1])
    want = {}
    for m in messages(folder, "order_json"):
        fields, reason = ref.json_reason(m["value"])
        if reason is None:
            want[(m["partition"], m["offset"])] = b"\x00\x00\x00\x00\x01" + ref.encode_body(fields, spec)
    got = {(r.partition, r.offset): bytes(r.value)
           for r in topics.transcode_json_to_avro_job(spark, folder).collect()}
    assert got == want


def test_publish_orders_round_trip(spark):
    folder = data_dir("odd")
    reg = registry(folder)
    events = pq.read_table(f"{folder}/order_events.parquet").to_pylist()
    fits = [e for e in events if e["customerId"] is not None and e["price"] is not None
            and e["state"] in ref.STATES and e["product"] in ref.PRODUCTS]
    got = topics.publish_orders_job(spark, folder).collect()
    assert len(got) == len(fits)
    by_seq = {}
    for e in fits:
        by_seq.setdefault(e["seq"], e)
    for r in got:
        fields, reason = ref.decode_framed(r.value, reg, "orders-value")
        assert reason is None
        e = by_seq[r.seq]
        for f in ["id", "customerId", "state", "product", "quantity"]:
            assert fields[f] == e[f]
        assert same_float(fields["price"], e["price"])
        assert bytes(r.key) == e["id"].encode("utf-8")


@pytest.mark.parametrize("table, subject", [("order_records", "orders-value"),
                                            ("validation_records", "order-validations-value")])
def test_damaged_messages_are_rejected_as_in_plain_python(spark, table, subject):
    """Real messages with one byte changed, cut off or added."""
    folder, pick = data_dir("sf0.01"), random.Random(5)
    values = [m["value"] for m in messages(folder, table) if m["value"]][:1500]
    for v in values[:]:
        at = pick.randrange(len(v))
        values += [v[:at] + bytes([pick.randrange(256)]) + v[at + 1:], v[:at], v + b"\0"]
    reg = avro.load_registry(spark.read.parquet(f"{folder}/schema_registry.parquet"))
    df = spark.createDataFrame(list(enumerate(values)), "n int, value binary")
    got = avro.decode_framed(df, reg, subject).drop("value", "schema_id").orderBy("n").collect()
    want = [ref.decode_framed(v, registry(folder), subject) for v in values]
    assert repr([(r[1], *r[2:]) for r in got]) == repr(
        [(reason, *(fields.values() if reason is None else [None] * (len(got[0]) - 2))) for fields, reason in want])
    assert {None, "bad_body"} < {r.reason for r in got}


def test_json_verdicts_read_back(spark):
    written = topics.json_topic_fraud_check_job(spark, data_dir("odd")).select("key", "value")
    want = sorted(f"{bytes(m.key).decode()} -> OrderValidation({v['orderId']},{v['checkType']},"
                  f"{v['validationResult']})" for m in written.collect() for v in [json.loads(bytes(m.value))])
    assert want and sorted(r.line for r in topics.json_validation_consumer(written).collect()) == want


@pytest.mark.parametrize("scale", SCALES)
def test_customer_totals_are_restored_from_json(spark, scale):
    log = [r for r in pq.read_table(f"{data_dir(scale)}/order_events.parquet").to_pylist()
           if r["state"] == "Created" and None not in (r["customerId"], r["ts"], r["price"])]
    want, sessions = {}, {}
    for r in sorted(log, key=lambda r: (r["ts"], r["seq"])):
        last, total = sessions.get(r["customerId"], (None, 0.0))
        total = r["quantity"] * r["price"] + (total if last and r["ts"] - last <= timedelta(hours=1) else 0.0)
        sessions[r["customerId"]] = r["ts"], total
        if math.isfinite(total) and r["product"] in schemas.PRODUCTS:
            want[r["customerId"]] = (r["seq"], tuple(r[f] for f in schemas.ORDER_FIELDS), round(total, 6))
    got = topics.customer_total_restore_job(spark, data_dir(scale)).collect()
    assert {r.customerId: (r.seq, tuple(r.order), round(r.value, 6)) for r in got} == want
    assert len(got) == len(want)


@pytest.mark.parametrize("scale", SCALES)
def test_order_validation_status(spark, scale):
    folder = data_dir(scale)
    reg = registry(folder)
    orders = []
    for m in messages(folder, "order_records"):
        fields, reason = ref.decode_framed(m["value"], reg, "orders-value")
        if reason is None and fields["state"] == "Created":
            orders.append((m["timestamp"], m["partition"], m["offset"], fields))
    want, open_sessions = {}, {}
    for ts, _, _, order in sorted(orders, key=lambda o: o[:3]):
        last, total = open_sessions.get(order["customerId"], (None, 0.0))
        if last is None or ts - last > timedelta(hours=1):
            total = 0.0
        total += order["quantity"] * order["price"]
        open_sessions[order["customerId"]] = ts, total
        row = want.setdefault(order["id"], {"orders": 0})
        row["orders"] += 1
        if not math.isnan(total):
            row["FraudCheck"] = "Fail" if total >= 1000 else "Pass"
    for m in sorted(messages(folder, "validation_records"), key=lambda m: (m["partition"], m["offset"])):
        fields, reason = ref.decode_framed(m["value"], reg, "order-validations-value")
        if reason is None and fields["checkType"] != "FraudCheck":
            want.setdefault(fields["orderId"], {"orders": 0})[fields["checkType"]] = fields["validationResult"]
    got = topics.order_validation_status_job(spark, folder).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        ((i, r["orders"], r.get("FraudCheck"), r.get("InventoryCheck"), r.get("OrderDetaislCheck"))
         for i, r in want.items()), key=str)


def test_topic_fraud_check_and_consumer(spark):
    folder = data_dir("odd")
    reg = registry(folder)
    lines = []
    for m in topics.topic_fraud_check_job(spark, folder).collect():
        fields, reason = ref.decode_framed(m.value, reg, "order-validations-value")
        assert reason is None and bytes(m.key).decode() == fields["orderId"]
        lines.append(f"{fields['orderId']} -> OrderValidation({fields['orderId']},FraudCheck,"
                     f"{fields['validationResult']})")
    assert lines and sorted(r.line for r in topics.end_to_end_job(spark, folder).collect()) == sorted(lines)


def test_order_state_table(spark):
    folder = data_dir("odd")
    reg = registry(folder)
    want = {}
    for m in sorted(messages(folder, "order_records"), key=lambda m: (m["partition"], m["offset"])):
        if m["key"] is None:
            continue
        if m["value"] is None:
            want.pop(m["key"], None)
            continue
        fields, reason = ref.decode_framed(m["value"], reg, "orders-value")
        if reason is None:
            want[m["key"]] = fields
    got = topics.order_state_table_job(spark, folder).collect()
    assert sorted((r.key, r.id, r.state, r.quantity) for r in got) == sorted(
        (k.decode("utf-8", "replace"), f["id"], f["state"], f["quantity"]) for k, f in want.items())


def test_validation_summary(spark):
    folder = data_dir("odd")
    reg = registry(folder)
    want = {}
    for m in messages(folder, "validation_records"):
        fields, reason = ref.decode_framed(m["value"], reg, "order-validations-value")
        if reason is None:
            want.setdefault((fields["checkType"], fields["validationResult"]), []).append(fields["orderId"])
    got = topics.validation_summary_job(spark, folder).collect()
    assert sorted(map(tuple, got)) == sorted((*k, len(v), len(set(v))) for k, v in want.items())
