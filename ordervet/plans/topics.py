"""Topic jobs: decode, quarantine, re-encode, publish and consume messages.

Each job is a DataFrame transformation over topic messages. The ``*_job``
functions wire one to the tables in a folder and to output folders under the
session's shared checkpoint folder, write the outputs the job promises
(typed tables, quarantines, topic folders, text logs) and return the main
result.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordervet import schemas
from ordervet.config import fresh_dir
from ordervet.functions import avro
from ordervet.functions import json as jsonfmt
from ordervet.functions.text import decimal_text, text_or_null
from ordervet.operators.changelog import latest_by_key
from ordervet.operators.orders import created_orders
from ordervet.operators.routing import verdicts
from ordervet.operators.sessions import nan_safe_verdict, session_scan
from ordervet.sources.tables import (
    read_order_events, read_schema_registry, read_topic, table_path)
from ordervet.sources.topics import assign_offsets, key_text, utf8, write_topic

TYPED = ["partition", "offset", *schemas.ORDER_FIELDS, "ts"]
QUARANTINE = ["partition", "offset", "key", "value", "reason"]


def _order_leaves(prefix: str = "") -> dict:
    return {(f,): F.col(prefix + f) for f in schemas.ORDER_FIELDS}


# ----------------------------------------------------------------------------
# Decoding


def decode_avro_orders(messages: DataFrame, registry: list) -> DataFrame:
    """Framed Avro order messages with typed fields and ``reason``."""
    out = avro.decode_framed(messages, registry, schemas.ORDERS_SUBJECT)
    return out.withColumn("ts", F.col("timestamp"))


def decode_json_orders(messages: DataFrame) -> DataFrame:
    """Plain-JSON order messages with typed fields and ``reason``."""
    return jsonfmt.decode_orders(messages).withColumn("ts", F.col("timestamp"))


def decode_orders(messages: DataFrame, fmt: str, registry: list | None = None) -> DataFrame:
    """Decode order messages in ``fmt`` ('avro' or 'json'), chosen once."""
    if fmt == "avro":
        return decode_avro_orders(messages, registry or [])
    if fmt == "json":
        return decode_json_orders(messages)
    raise ValueError(f"unknown order format {fmt!r}")


def split_decoded(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed orders, quarantine with raw bytes and the reason)."""
    good = decoded.where(F.col("reason").isNull()).select(*TYPED)
    bad = decoded.where(F.col("reason").isNotNull()).select(*QUARANTINE)
    return good, bad


def _registry(spark: SparkSession, folder: str) -> list:
    return avro.load_registry(read_schema_registry(spark, folder))


def _stage(df: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back, so that later steps don't repeat its work."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def decode_once(messages: DataFrame, fmt: str, registry: list | None = None) -> DataFrame:
    """``decode_orders``, written to the shared folder so that each message is decoded once."""
    base = fresh_dir(messages.sparkSession, "decoded-orders")
    return _stage(decode_orders(messages, fmt, registry), f"{base}/decoded")


def _write_outputs(spark: SparkSession, name: str, typed: DataFrame,
                   quarantine: DataFrame) -> DataFrame:
    base = fresh_dir(spark, name)
    typed.write.parquet(f"{base}/typed")
    quarantine.write.parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/typed")


def order_topic_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the Avro orders topic into typed orders and a quarantine."""
    messages = read_topic(spark, table_path(folder, "order_records"))
    good, bad = split_decoded(decode_once(messages, "avro", _registry(spark, folder)))
    return _write_outputs(spark, "order-topic-ingest", good, bad)


def json_topic_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the plain-JSON orders topic strictly, quarantining rejects."""
    messages = read_topic(spark, table_path(folder, "order_json"))
    good, bad = split_decoded(decode_once(messages, "json"))
    return _write_outputs(spark, "json-topic-ingest", good, bad)


def decode_strict(decoded: DataFrame) -> DataFrame:
    """Typed orders, or a failed job if any message is rejected."""
    failure = F.raise_error(F.concat(
        F.lit("rejected message at partition "), F.col("partition").cast("string"),
        F.lit(" offset "), F.col("offset").cast("string"), F.lit(": "),
        F.col("reason")))
    # The check is a filter, so no selection of columns can prune it away.
    passed = F.when(F.col("reason").isNotNull(), failure.cast("boolean")).otherwise(True)
    return decoded.where(passed).select(*TYPED)


def avro_json_decode_strict_job(spark: SparkSession, folder: str) -> DataFrame:
    """Registry-free Avro-JSON decode with no error handling."""
    messages = read_topic(spark, table_path(folder, "order_json"))
    return decode_strict(decode_json_orders(messages))


# ----------------------------------------------------------------------------
# Encoding


def encode_orders(orders: DataFrame, fmt: str, registry: list | None = None,
                  prefix: str = "") -> tuple[Column, Column]:
    """(message value, fits) for rows holding the Order fields, in ``fmt``."""
    leaves = _order_leaves(prefix)
    if fmt == "avro":
        schema = order_schema(registry or [])
        return avro.framed(schema, leaves), avro.fits_schema(schema, leaves)
    if fmt == "json":
        price = F.col(prefix + "price")
        fits = (F.col(prefix + "customerId").isNotNull() & F.col(prefix + "id").isNotNull()
                & price.isNotNull() & ~F.isnan(price)
                & (F.abs(price) != float("inf")))
        return utf8(jsonfmt.order_json(prefix)), fits
    raise ValueError(f"unknown order format {fmt!r}")


def order_schema(registry: list, schema_id: int = 1) -> avro.WriterSchema:
    for s in registry:
        if s.schema_id == schema_id:
            return s
    raise ValueError(f"schema {schema_id} is not registered")


def transcode(messages: DataFrame, source: str, target: str,
              registry: list | None = None) -> tuple[DataFrame, DataFrame]:
    """Re-encode order messages from one format to another.

    ``source`` and ``target`` ('avro' or 'json') pick the codecs once, when
    the plan is built. Returns (re-encoded messages, quarantine).
    """
    decoded = decode_once(messages, source, registry)
    if target == "avro":
        schema = order_schema(registry or [])
        leaves = _order_leaves()
        value, fits = avro.framed(schema, leaves), avro.fits_schema(schema, leaves)
    elif target == "json":
        value, fits = encode_orders(decoded, "json")
    else:
        raise ValueError(f"unknown order format {target!r}")
    decoded = decoded.withColumn(
        "reason", F.coalesce(F.col("reason"),
                             F.when(~fits, F.lit("not_encodable"))))
    out = (decoded.where(F.col("reason").isNull())
           .select("partition", "offset", "key", value.alias("value")))
    bad = decoded.where(F.col("reason").isNotNull()).select(*QUARANTINE)
    return out, bad


def transcode_job(spark: SparkSession, folder: str, source: str = "avro",
                  target: str = "json") -> DataFrame:
    """Avro orders topic to the plain-JSON order format."""
    table = "order_records" if source == "avro" else "order_json"
    messages = read_topic(spark, table_path(folder, table))
    out, bad = transcode(messages, source, target, _registry(spark, folder))
    return _write_outputs(spark, f"transcode-{source}-{target}", out, bad)


def transcode_json_to_avro_job(spark: SparkSession, folder: str) -> DataFrame:
    return transcode_job(spark, folder, source="json", target="avro")


def json_encode(events: DataFrame) -> DataFrame:
    """The order log as compact JSON order messages keyed by order id."""
    value, fits = encode_orders(events, "json")
    return events.where(fits).select("seq", utf8(F.col("id")).alias("key"),
                                     value.alias("value"))


def json_encode_job(spark: SparkSession, folder: str) -> DataFrame:
    return json_encode(read_order_events(spark, folder))


def publish(events: DataFrame, registry: list) -> tuple[DataFrame, DataFrame]:
    """Order log rows as framed Avro messages for the orders topic.

    Returns (messages with seq, topic, key, value, partition, offset,
    timestamp; rows that do not fit the Order record).
    """
    schema = order_schema(registry)
    leaves = _order_leaves()
    fits = avro.fits_schema(schema, leaves)
    good = events.where(fits)
    bad = events.where(~fits)
    messages = good.select(
        "seq", F.lit(schemas.ORDERS_TOPIC).alias("topic"),
        utf8(F.col("id")).alias("key"), avro.framed(schema, leaves).alias("value"),
        F.col("ts").alias("timestamp"))
    return assign_offsets(messages, "seq"), bad


def publish_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the order log to an orders topic folder as framed Avro."""
    events = read_order_events(spark, folder)
    messages, bad = publish(events, _registry(spark, folder))
    base = fresh_dir(spark, "publish-orders")
    messages.write.parquet(f"{base}/staged")
    staged = spark.read.parquet(f"{base}/staged")
    write_topic(staged, f"{base}/topic-orders")
    bad.write.parquet(f"{base}/quarantine")
    return staged.select("seq", "topic", "key", "value")


def order_value_encode(events: DataFrame, registry: list,
                       gap: timedelta = schemas.SESSION_GAP) -> tuple[DataFrame, DataFrame]:
    """Each Created order with its running total as a framed OrderValue.

    Keyed by customer, as the session store's changelog is. Returns
    (messages, orders that do not fit the record).
    """
    schema = order_schema(registry, 3)
    scanned = session_scan(created_orders(events), gap=gap)
    leaves = {("order", f): F.col(f) for f in schemas.ORDER_FIELDS}
    leaves[("value",)] = F.col("total")
    fits = avro.fits_schema(schema, leaves)
    good = scanned.where(fits).select(
        "seq", utf8(F.col("customerId")).alias("key"),
        avro.framed(schema, leaves).alias("value"))
    return good, scanned.where(~fits)


def order_value_encode_job(spark: SparkSession, folder: str) -> DataFrame:
    good, bad = order_value_encode(read_order_events(spark, folder),
                                   _registry(spark, folder))
    bad.write.parquet(f"{fresh_dir(spark, 'order-value-encode')}/quarantine")
    return good


def order_value_messages(events: DataFrame, gap: timedelta = schemas.SESSION_GAP) -> DataFrame:
    """Each Created order with its running total as a JSON OrderValue, keyed by customer.

    ``offset`` is the order's place among those of its customer.
    """
    return session_scan(created_orders(events), gap=gap).select(
        "seq", F.col("order_no").alias("offset"), utf8(F.col("customerId")).alias("key"),
        utf8(jsonfmt.order_value_json()).alias("value"))


def restore_totals(decoded: DataFrame) -> DataFrame:
    """Each customer's latest order and session total, from decoded OrderValue messages.

    Messages that did not decode count for nothing; a customer without others has no row.
    """
    last = decoded.where("reason IS NULL").groupBy("key").agg(
        F.max_by(F.struct("seq", "order", F.col("session_total").alias("value")), "offset").alias("last"))
    return last.select(key_text().alias("customerId"), "last.*")


def customer_total_restore_job(spark: SparkSession, folder: str) -> DataFrame:
    """Restore customers' totals from JSON OrderValue messages, quarantining rejects."""
    messages = order_value_messages(read_order_events(spark, folder)).withColumnRenamed("value", "raw")
    decoded = jsonfmt.decode_records(messages, schemas.ORDER_VALUE, "raw").withColumnRenamed("value", "session_total")
    base = fresh_dir(spark, "customer-total-restore")
    decoded = _stage(decoded, f"{base}/decoded")
    decoded.where("reason IS NOT NULL").select("seq", "key", F.col("raw").alias("value"), "reason").write.parquet(
        f"{base}/quarantine")
    return restore_totals(decoded)


def render_orders(events: DataFrame) -> DataFrame:
    """The producer's log line for each order of the log."""
    fields = [text_or_null(F.col(c)) for c in ("id", "customerId", "state", "product")]
    line = F.concat(F.lit("produced order: Order("), F.concat_ws(",", *fields),
                    F.lit(","), text_or_null(F.col("quantity")), F.lit(","),
                    F.coalesce(decimal_text(F.col("price")), F.lit("null")), F.lit(")"))
    return events.select("seq", line.alias("line"))


def render_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = render_orders(read_order_events(spark, folder))
    lines.select("line").write.text(fresh_dir(spark, "render-orders"))
    return lines


# ----------------------------------------------------------------------------
# Verdict messages


def decode_validations(messages: DataFrame, registry: list) -> DataFrame:
    return avro.decode_framed(messages, registry, schemas.VALIDATIONS_SUBJECT)


def verdict_line() -> Column:
    return F.concat(key_text(), F.lit(" -> OrderValidation("), F.col("orderId"),
                    F.lit(","), F.col("checkType"), F.lit(","),
                    F.col("validationResult"), F.lit(")"))


def consumer_lines(decoded: DataFrame) -> DataFrame:
    """The consumer's log line for each decoded verdict message."""
    return decoded.where(F.col("reason").isNull()).select(
        "partition", "offset", verdict_line().alias("line"))


def json_validation_consumer(messages: DataFrame) -> DataFrame:
    """Render a line for each JSON verdict and quarantine all other messages.

    ``messages`` needs ``key`` and ``value``. The lines are also written as text.
    """
    spark = messages.sparkSession
    base = fresh_dir(spark, "json-validation-consumer")
    decoded = _stage(jsonfmt.decode_validations(messages.select("key", "value")), f"{base}/decoded")
    lines = decoded.where(F.col("reason").isNull()).select(verdict_line().alias("line"))
    lines.write.text(f"{base}/lines")
    decoded.where(F.col("reason").isNotNull()).select("key", "value", "reason").write.parquet(
        f"{base}/quarantine")
    return lines


def validation_consumer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the verdict topic from its earliest offset and render lines."""
    messages = read_topic(spark, table_path(folder, "validation_records"))
    decoded = decode_validations(messages, _registry(spark, folder))
    base = fresh_dir(spark, "validation-consumer")
    decoded.write.parquet(f"{base}/decoded")
    decoded = spark.read.parquet(f"{base}/decoded")
    lines = consumer_lines(decoded)
    lines.select("line").write.text(f"{base}/lines")
    decoded.where(F.col("reason").isNotNull()).select(*QUARANTINE).write.parquet(
        f"{base}/quarantine")
    return lines


def validation_summary(decoded: DataFrame) -> DataFrame:
    return (decoded.where(F.col("reason").isNull())
            .groupBy("checkType", "validationResult")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("orderId").alias("orders")))


def validation_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    messages = read_topic(spark, table_path(folder, "validation_records"))
    return validation_summary(decode_validations(messages, _registry(spark, folder)))


def decode_rejects_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages per topic and first failing check."""
    registry = _registry(spark, folder)
    orders = decode_avro_orders(read_topic(spark, table_path(folder, "order_records")),
                                registry)
    checks = decode_validations(read_topic(spark, table_path(folder, "validation_records")),
                                registry)
    json_orders = decode_json_orders(read_topic(spark, table_path(folder, "order_json")))
    parts = [orders.select(F.lit("order_records").alias("source"), "reason"),
             json_orders.select(F.lit("order_json").alias("source"), "reason"),
             checks.select(F.lit("validation_records").alias("source"), "reason")]
    allr = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return (allr.where(F.col("reason").isNotNull()).groupBy("source", "reason")
            .agg(F.count(F.lit(1)).alias("messages")))


def order_state_table(decoded: DataFrame) -> DataFrame:
    """Latest decoded value per message key; tombstones delete the key.

    Values that do not decode are skipped as if absent.
    """
    counting = decoded.where(F.col("key").isNotNull()
                             & (F.col("value").isNull() | F.col("reason").isNull()))
    table = latest_by_key(
        counting.withColumn("_deleted", F.col("value").isNull()),
        key="key", order=["partition", "offset"],
        values=[*schemas.ORDER_FIELDS, "timestamp"], deleted="_deleted")
    return table.select(key_text().alias("key"), *schemas.ORDER_FIELDS,
                        F.col("timestamp").alias("updated_at"))


def order_state_table_job(spark: SparkSession, folder: str) -> DataFrame:
    messages = read_topic(spark, table_path(folder, "order_records"))
    return order_state_table(decode_avro_orders(messages, _registry(spark, folder)))


def verdict_messages(typed_orders: DataFrame, fmt: str, registry: list | None = None,
                     gap: timedelta = schemas.SESSION_GAP,
                     limit: float = schemas.FRAUD_LIMIT) -> DataFrame:
    """The fraud check over typed topic orders, as verdict messages.

    Ties in message time are broken by (partition, offset). Output columns:
    key, value, topic.
    """
    scanned = session_scan(created_orders(typed_orders), gap=gap,
                           order=("partition", "offset"))
    judged = verdicts(scanned, limit=limit)
    if fmt == "avro":
        schema = avro.latest_schema(registry or [], schemas.VALIDATIONS_SUBJECT)
        leaves = {(f,): F.col(f) for f in ("orderId", "checkType", "validationResult")}
        value = avro.framed(schema, leaves)
    elif fmt == "json":
        value = utf8(jsonfmt.json_object([
            ("orderId", F.col("orderId"), "string"),
            ("checkType", F.col("checkType"), "string"),
            ("validationResult", F.col("validationResult"), "string")]))
    else:
        raise ValueError(f"unknown verdict format {fmt!r}")
    return judged.select(utf8(F.col("orderId")).alias("key"), value.alias("value"),
                         F.lit(schemas.VALIDATIONS_TOPIC).alias("topic"))


def topic_fraud_check(messages: DataFrame, fmt: str,
                      registry: list | None = None) -> tuple[DataFrame, DataFrame]:
    """The stream job over a batch of order messages: (verdicts, quarantine)."""
    good, bad = split_decoded(decode_once(messages, fmt, registry))
    return verdict_messages(good, fmt, registry), bad


def _publish_verdicts(spark: SparkSession, name: str, out: DataFrame,
                      bad: DataFrame) -> tuple[str, DataFrame]:
    base = fresh_dir(spark, name)
    staged = out.withColumn("_n", F.monotonically_increasing_id())
    staged.write.parquet(f"{base}/staged")
    staged = spark.read.parquet(f"{base}/staged")
    bad.write.parquet(f"{base}/quarantine")
    topic = assign_offsets(staged.withColumn("timestamp", F.current_timestamp()), "_n")
    write_topic(topic, f"{base}/topic-order-validations")
    return f"{base}/topic-order-validations", staged.drop("_n")


def topic_fraud_check_job(spark: SparkSession, folder: str) -> DataFrame:
    messages = read_topic(spark, table_path(folder, "order_records"))
    registry = _registry(spark, folder)
    out, bad = topic_fraud_check(messages, "avro", registry)
    return _publish_verdicts(spark, "topic-fraud-check", out, bad)[1]


def json_topic_fraud_check_job(spark: SparkSession, folder: str) -> DataFrame:
    messages = read_topic(spark, table_path(folder, "order_json"))
    out, bad = topic_fraud_check(messages, "json")
    return _publish_verdicts(spark, "json-topic-fraud-check", out, bad)[1]


def order_validation_status(orders: DataFrame, validations: DataFrame) -> DataFrame:
    """Each order id's latest result of every check, null where it is missing.

    ``orders`` are typed topic orders, which get their fraud check here;
    ``validations`` are decoded verdict messages, used for the other two checks.
    """
    scanned = session_scan(created_orders(orders), order=("partition", "offset"))
    judged = scanned.select(
        F.col("id").alias("orderId"), F.lit(1).alias("n"),
        F.lit(schemas.CHECK_FRAUD).alias("checkType"),
        nan_safe_verdict(F.col("total"), schemas.FRAUD_LIMIT).alias("result"),
        F.struct(F.unix_micros("ts").alias("us"), "partition", "offset").alias("at"))
    others = validations.where(
        F.col("reason").isNull() & (F.col("checkType") != schemas.CHECK_FRAUD)).select(
        "orderId", F.lit(0).alias("n"), "checkType", F.col("validationResult").alias("result"),
        F.struct(F.lit(0).cast("long").alias("us"), "partition", "offset").alias("at"))

    def latest(check: str) -> Column:
        counts = (F.col("checkType") == check) & F.col("result").isNotNull()
        return F.max_by("result", F.when(counts, F.col("at")))

    names = dict(zip(schemas.CHECK_TYPES, ("inventory_check", "fraud_check", "details_check")))
    found = judged.unionByName(others).groupBy("orderId").agg(
        F.sum("n").alias("orders"), *[latest(check).alias(name) for check, name in names.items()])
    return found.select("orderId", "orders", "fraud_check", "inventory_check", "details_check")


def order_validation_status_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which checks each order of the orders topic has passed, failed or still lacks."""
    registry = _registry(spark, folder)
    messages = read_topic(spark, table_path(folder, "order_records"))
    orders, _ = split_decoded(decode_once(messages, "avro", registry))
    validations = decode_validations(
        read_topic(spark, table_path(folder, "validation_records")), registry)
    return order_validation_status(orders, validations)


def end_to_end_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orders topic -> fraud check -> verdicts topic -> consumer log lines."""
    registry = _registry(spark, folder)
    messages = read_topic(spark, table_path(folder, "order_records"))
    out, bad = topic_fraud_check(messages, "avro", registry)
    topic_path, _ = _publish_verdicts(spark, "end-to-end", out, bad)
    decoded = decode_validations(read_topic(spark, topic_path), registry)
    lines = _stage(consumer_lines(decoded), f"{topic_path}-lines")
    lines_path = topic_path.rsplit("/", 1)[0] + "/lines"
    lines.select("line").write.text(lines_path)
    return lines.select("line")
