"""ordervet: order validation on Spark.

Groups each customer's orders into activity sessions, keeps a running spend
per session and gives every order a Pass or Fail fraud verdict, for batch
DataFrames and Structured Streaming alike. Around that core sit the message
codecs (plain JSON, registry-framed Avro), topic sources and sinks kept as
files, changelog and late-data operators, and reports.
"""

__version__ = "0.1.0"
