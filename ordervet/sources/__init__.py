"""Readers for the order log, topic folders and the schema registry table."""

from ordervet.sources.tables import (
    read_order_events, read_schema_registry, read_topic, table_path)
