"""Strict decoding of JSON orders."""

import pytest
from pyspark.sql import functions as F

from ordervet import schemas
from ordervet.plans.topics import decode_strict

ORDER = ('{"id":"a","customerId":"c","state":"Created","product":"Jumpers",'
         '"quantity":2,"price":250.0}')


def test_strict_decoding_fails_even_when_only_counted(spark):
    df = spark.createDataFrame([(0, 1, "not_json")], "partition int, offset long, reason string")
    df = df.select("*", *[F.lit(None).cast("string").alias(f) for f in schemas.ORDER_FIELDS],
                   F.current_timestamp().alias("ts"))
    with pytest.raises(Exception, match="rejected message"):
        decode_strict(df).count()
