"""Record types, enum symbols and workload constants of the order domain."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import types as T

# Enum symbols in their declared order. These are wire values: the spelling
# of "OrderDetaislCheck" is part of the format and must not be corrected.
ORDER_STATES = ["Created", "Validated", "Failed", "Shipped"]
PRODUCTS = ["Jumpers", "Underpants", "Stockings"]
CHECK_TYPES = ["InventoryCheck", "FraudCheck", "OrderDetaislCheck"]
VALIDATION_RESULTS = ["Pass", "Fail", "Error"]

# Workload constants: a session total at or above the limit fails; sessions
# close after one hour without orders.
FRAUD_LIMIT = 1000.0
SESSION_GAP = timedelta(hours=1)
GRACE = timedelta(0)

# Topic names and their registry subjects.
ORDERS_TOPIC = "orders"
VALIDATIONS_TOPIC = "order-validations"
ORDERS_SUBJECT = "orders-value"
VALIDATIONS_SUBJECT = "order-validations-value"
CHECK_FRAUD = "FraudCheck"
BRANCH_ABOVE = "limit-above"
BRANCH_BELOW = "limit-below"

ORDER = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("customerId", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
])
ORDER_FIELDS = [f.name for f in ORDER.fields]

ORDER_VALUE = T.StructType([
    T.StructField("order", ORDER),
    T.StructField("value", T.DoubleType()),
])

ORDER_VALIDATION = T.StructType([
    T.StructField("orderId", T.StringType()),
    T.StructField("checkType", T.StringType()),
    T.StructField("validationResult", T.StringType()),
])

# An order as it lands in the decoded log: the record plus event time and
# arrival position.
ORDER_EVENT = T.StructType(ORDER.fields + [
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
])

# The columns a topic reader gives for each message.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

SCHEMA_REGISTRY = T.StructType([
    T.StructField("schema_id", T.LongType()),
    T.StructField("subject", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("schema_json", T.StringType()),
])

TYPED_ORDER = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
] + ORDER.fields + [T.StructField("ts", T.TimestampType())])

QUARANTINE = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("reason", T.StringType()),
])
