"""Order selection and order value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CREATED = "Created"


def order_value(quantity: str = "quantity", price: str = "price") -> Column:
    """quantity * price in double precision, unrounded."""
    return F.col(quantity).cast("double") * F.col(price)


def created_orders(events: DataFrame, key: str = "customerId",
                   time: str = "ts", amount: str = "price") -> DataFrame:
    """Orders that take part in the fraud check.

    Only rows whose state is exactly ``Created`` (case and blanks matter) and
    whose customer, event time and price are present are orders; every other
    row gets no verdict and does not extend a session. Adds ``value``.
    """
    return (events
            .where((F.col("state") == F.lit(CREATED))
                   & F.col(key).isNotNull() & F.col(time).isNotNull()
                   & F.col(amount).isNotNull())
            .withColumn("value", order_value()))
