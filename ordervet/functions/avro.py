"""Registry-framed Avro binary messages as Spark SQL expressions.

A framed message is byte ``0x00``, the writer schema id as 4 bytes big-endian,
then the Avro binary body. The order records need only records, strings,
ints, longs, doubles and enums. Encoding is written with built-in column
functions (hex, shifts, concat), so it stays inside whole-stage code
generation; decoding reads all bodies of an Arrow batch together, as arrays.
Neither needs an Avro library on the cluster.

Decoding reads each body with the writer schema named by its id and maps
enums by symbol name, so writers whose symbol orders differ agree. Schemas are
taken from a registry table at plan time; the registry is a small catalogue of
schema versions and is size-checked when it is read.

Body layout per type: string = zigzag varint byte length + UTF-8 bytes;
int/long/enum index = zigzag varint; double = 8 bytes little-endian IEEE 754.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_REGISTRY_ROWS = 100_000

# Reasons a framed message is rejected, in the order they are checked.
NULL_VALUE = "null_value"
TOO_SHORT = "too_short"
BAD_MAGIC = "bad_magic"
UNKNOWN_SCHEMA = "unknown_schema"
WRONG_SUBJECT = "wrong_subject"
BAD_BODY = "bad_body"
REASONS = [NULL_VALUE, TOO_SHORT, BAD_MAGIC, UNKNOWN_SCHEMA, WRONG_SUBJECT, BAD_BODY]


# ----------------------------------------------------------------------------
# Schemas


@dataclass(frozen=True)
class Leaf:
    """A primitive or enum field, flattened out of nested records."""
    path: tuple[str, ...]
    kind: str                       # string | int | long | double | enum
    symbols: tuple[str, ...] = ()


@dataclass
class WriterSchema:
    schema_id: int
    subject: str
    version: int
    name: str
    leaves: list[Leaf] = field(default_factory=list)

    @property
    def layout(self) -> tuple:
        return tuple((leaf.path, leaf.kind) for leaf in self.leaves)


def _flatten(node, path: tuple[str, ...], named: dict) -> list[Leaf]:
    if isinstance(node, str):
        if node in named:
            return _flatten(named[node], path, named)
        if node in ("string", "int", "long", "double"):
            return [Leaf(path, node)]
        raise ValueError(f"unsupported Avro type {node!r}")
    if isinstance(node, dict):
        kind = node.get("type")
        if kind == "record":
            named[node["name"]] = node
            if "namespace" in node:
                named[f"{node['namespace']}.{node['name']}"] = node
            leaves = []
            for f in node["fields"]:
                leaves += _flatten(f["type"], path + (f["name"],), named)
            return leaves
        if kind == "enum":
            named[node["name"]] = node
            return [Leaf(path, "enum", tuple(node["symbols"]))]
        return _flatten(kind, path, named)
    raise ValueError(f"unsupported Avro schema {node!r}")


def parse_schema(schema_id: int, subject: str, version: int,
                 text: str) -> WriterSchema:
    doc = json.loads(text)
    return WriterSchema(int(schema_id), subject, int(version), doc.get("name", ""),
                        _flatten(doc, (), {}))


def load_registry(registry: DataFrame) -> list[WriterSchema]:
    """Read the schema table once, at plan time, with a size check."""
    rows = (registry.select("schema_id", "subject", "version", "schema_json")
            .limit(MAX_REGISTRY_ROWS + 1).collect())
    if len(rows) > MAX_REGISTRY_ROWS:
        raise ValueError("schema registry table is larger than expected")
    return [parse_schema(r.schema_id, r.subject, r.version, r.schema_json)
            for r in rows]


def latest_schema(schemas: Sequence[WriterSchema], subject: str) -> WriterSchema:
    found = [s for s in schemas if s.subject == subject]
    if not found:
        raise ValueError(f"no schema registered under {subject!r}")
    return max(found, key=lambda s: (s.version, s.schema_id))


# ----------------------------------------------------------------------------
# Decoding


class _Bodies:
    """A reader that moves through the Avro bodies of many messages at once.

    ``at`` is the place in ``data`` that it has reached in each message, ``end`` where the
    message ends, and ``ok`` whether all was well so far.
    """

    def __init__(self, data: np.ndarray, at: np.ndarray, end: np.ndarray) -> None:
        self.data, self.at, self.end = np.append(data, np.zeros(8, np.uint8)), at.copy(), end
        self.ok = np.ones(len(at), bool)

    def _taken(self, size: np.ndarray | int) -> np.ndarray:
        """Move on by so many bytes, where the message has them; returns the old places."""
        self.ok &= (size >= 0) & (size <= self.end - self.at)
        before = np.where(self.ok, self.at, 0)
        self.at = np.where(self.ok, before + size, self.end)
        return before

    def varint(self) -> np.ndarray:
        raw, more = np.zeros(len(self.at), np.uint64), self.ok.copy()
        for k in range(10):
            self.ok &= ~more | (self.at < self.end)
            more &= self.ok
            if not more.any():
                break
            byte = np.where(more, self.data[self.at], 0).astype(np.uint64)
            raw |= (byte & np.uint64(127)) << np.uint64(7 * k)
            self.at += more
            more &= byte > (127 if k < 9 else 1)
        self.ok &= ~more
        return (raw >> np.uint64(1)).view(np.int64) ^ -(raw & np.uint64(1)).view(np.int64)

    def double(self) -> np.ndarray:
        return self.data[self._taken(8)[:, None] + np.arange(8)].view("<f8").ravel()

    def string(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and sizes."""
        size = self.varint()
        return self._taken(size), np.where(self.ok, size, 0)

    def leaf(self, leaf: Leaf) -> np.ndarray | tuple[np.ndarray, np.ndarray]:
        if leaf.kind == "string":
            return self.string()
        if leaf.kind == "double":
            return self.double()
        value = self.varint()
        low, high = {"enum": (0, len(leaf.symbols)), "int": (-2**31, 2**31)}.get(leaf.kind, (-2**63, None))
        self.ok &= (value >= low) & (high is None or value < high)
        return value


def _text_array(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Slices of a buffer as a text column; that they are valid UTF-8 is checked later."""
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    taken = data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(taken)])


def _named(codes: np.ndarray, names: Sequence[str]) -> pa.Array:
    """Names by their number; -1 is null."""
    return pa.DictionaryArray.from_arrays(pa.array(codes, pa.int32(), mask=codes < 0), pa.array(names, pa.string())).cast(
        pa.string())


def _decoded(values: pa.Array, registry: Sequence[WriterSchema], subject: str, target: Sequence[Leaf]) -> list[pa.Array]:
    """Schema id, reason and fields of a column of messages."""
    values, n = values.cast(pa.large_binary()), len(values)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset:values.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(1, np.uint8)
    start, end = offsets[:-1], offsets[1:]
    head = data[np.minimum(start[:, None] + np.arange(5), len(data) - 1)].astype(np.int64)
    ids = head[:, 1:] @ (256 ** np.arange(3, -1, -1))
    known, mine = ([s.schema_id for s in registry if subject in (None, s.subject)] for subject in (None, subject))
    reasons = np.select([values.is_null().to_numpy(zero_copy_only=False), end - start < 5, head[:, 0] != 0,
                         ~np.isin(ids, known), ~np.isin(ids, mine)], range(5), -1)
    fields = [[np.zeros(n, np.int64), np.zeros(n, np.int64)] if leaf.kind == "string"
              else np.zeros(n, np.float64 if leaf.kind == "double" else np.int64) for leaf in target]
    symbols = [sorted({x for s in registry for leaf in s.leaves for x in leaf.symbols if leaf.path == own.path})
               for own in target]
    for schema in registry:
        rows = np.flatnonzero((reasons < 0) & (ids == schema.schema_id))
        if schema.subject != subject or not len(rows):
            continue
        reader = _Bodies(data, start[rows] + 5, end[rows])
        found = {leaf.path: (leaf, reader.leaf(leaf)) for leaf in schema.leaves}
        complete = all(leaf.path in found for leaf in target)
        reasons[rows[~(reader.ok & (reader.at == reader.end) & complete)]] = REASONS.index(BAD_BODY)
        for own, field_, names in zip(target, fields, symbols) if complete else ():
            leaf, value = found[own.path]
            if leaf.kind == "string":
                field_[0][rows], field_[1][rows] = value
            elif leaf.kind == "enum":
                places = np.array([names.index(x) for x in leaf.symbols])
                field_[rows] = places[np.clip(value, 0, len(places) - 1)]
            else:
                field_[rows] = value
    bad = reasons >= 0
    columns = []
    for leaf, value, names in zip(target, fields, symbols):
        if leaf.kind == "string":
            columns.append(_text_array(data, value[0], np.where(bad, 0, value[1])).cast(pa.string()))
        elif leaf.kind == "enum":
            columns.append(_named(np.where(bad, -1, value), names))
        else:
            columns.append(pa.array(np.where(bad, 0, value), {"int": pa.int32(), "long": pa.int64()}.get(leaf.kind), mask=bad))
    headless = (reasons >= 0) & (reasons <= REASONS.index(BAD_MAGIC))
    return [pa.array(ids, mask=headless), _named(reasons, REASONS), *columns]


def decode_framed(messages: DataFrame, registry: Sequence[WriterSchema],
                  subject: str, value: str = "value") -> DataFrame:
    """Decode framed Avro values of one subject.

    Adds ``schema_id``, ``reason`` and one column per leaf of the subject's
    newest record schema (the field path joined with ``_``). ``reason`` is
    null for a decoded message, else the first failed check: null_value,
    too_short, bad_magic, unknown_schema, wrong_subject, bad_body. Writer
    fields are matched to output columns by name, enums by symbol.

    Spark has no Avro reader for single messages without its Avro package. Here the
    messages of an Arrow batch are read together, field by field, as arrays. The
    registry travels to the tasks inside the function.
    """
    if not any(s.subject == subject for s in registry):
        raise ValueError(f"no schema registered under {subject!r}")
    target = latest_schema(registry, subject).leaves
    names = ["_".join(leaf.path) for leaf in target]
    spark_type = {"int": T.IntegerType(), "long": T.LongType(), "double": T.DoubleType()}
    out_schema = T.StructType(
        list(messages.schema.fields)
        + [T.StructField("schema_id", T.LongType()), T.StructField("reason", T.StringType())]
        + [T.StructField(n, spark_type.get(leaf.kind, T.StringType())) for n, leaf in zip(names, target)])

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *_decoded(batch.column(value), registry, subject, target)], names=out_schema.names)

    out = messages.mapInArrow(decode_batches, out_schema)
    valid = reduce(and_, [F.is_valid_utf8(n) for n, leaf in zip(names, target) if leaf.kind == "string"], F.lit(True))
    out = out.withColumn("reason", F.when(F.col("reason").isNull() & ~valid, F.lit(BAD_BODY)).otherwise(F.col("reason")))
    return out.withColumns({n: F.when(F.col("reason").isNull(), F.col(n)) for n in names})


# ----------------------------------------------------------------------------
# Encoding


def _reversed_pairs(hexstr: Column, nbytes: int) -> Column:
    return F.concat(*[F.substring(hexstr, 2 * (nbytes - 1 - i) + 1, 2)
                      for i in range(nbytes)])


def _hex_byte(v: Column) -> Column:
    return F.lpad(F.hex(v), 2, "0")


def zigzag_varint_hex(n: Column) -> Column:
    """Hex text of the zigzag varint encoding of an int or long column."""
    v = n.cast("long")
    z = F.when(v >= 0, v * 2).otherwise(-v * 2 - 1)
    parts = []
    for k in range(10):
        chunk = F.shiftright(z, 7 * k).bitwiseAND(127)
        more = F.shiftright(z, 7 * (k + 1)) > 0
        byte = F.when(more, chunk.bitwiseOR(128)).otherwise(chunk)
        needed = F.lit(True) if k == 0 else F.shiftright(z, 7 * k) > 0
        parts.append(F.when(needed, _hex_byte(byte)).otherwise(F.lit("")))
    return F.concat(*parts)


def double_bits(x: Column) -> Column:
    """IEEE 754 bits of a double as a long (NaN as the canonical quiet NaN)."""
    raw = F.abs(x)
    # Keep the exponent arithmetic finite for NaN, the infinities and zero;
    # those cases are answered before the finite branch is used.
    a = F.when((raw > 0) & (raw < float("inf")), raw).otherwise(F.lit(1.0))
    e0 = F.floor(F.log2(a)).cast("int")
    e1 = F.when(F.pow(F.lit(2.0), e0) > a, e0 - 1).otherwise(e0)
    e = F.when(F.pow(F.lit(2.0), e1 + 1) <= a, e1 + 1).otherwise(e1)
    subnormal = a < F.lit(2.2250738585072014e-308)
    man = F.when(subnormal, a * F.pow(F.lit(2.0), F.lit(1022))
                 * F.pow(F.lit(2.0), F.lit(52))).otherwise(
        (a / F.pow(F.lit(2.0), e) - 1.0) * F.pow(F.lit(2.0), F.lit(52))).cast("long")
    exp = F.when(subnormal, F.lit(0)).otherwise(e + 1023).cast("long")
    negative = F.startswith(x.cast("string"), F.lit("-"))
    sign = F.when(negative, F.lit(-9223372036854775808)).otherwise(F.lit(0)).cast("long")
    finite = sign.bitwiseOR(F.shiftleft(exp, 52)).bitwiseOR(man)
    return (F.when(F.isnan(x), F.lit(0x7FF8000000000000))
            .when(x == float("inf"), F.lit(0x7FF0000000000000))
            .when(x == float("-inf"), F.lit(-4503599627370496))
            .when(x == 0, sign)
            .otherwise(finite))


def double_hex(x: Column) -> Column:
    """Hex text of a double as 8 bytes little-endian."""
    return _reversed_pairs(F.lpad(F.hex(double_bits(x)), 16, "0"), 8)


def string_hex(s: Column) -> Column:
    data = F.encode(s, "UTF-8")
    return F.concat(zigzag_varint_hex(F.octet_length(data)), F.hex(data))


def enum_hex(s: Column, symbols: Sequence[str]) -> Column:
    idx = F.array_position(F.array(*[F.lit(x) for x in symbols]), s) - 1
    return zigzag_varint_hex(idx)


def enum_fits(s: Column, symbols: Sequence[str]) -> Column:
    return s.isNotNull() & s.isin(list(symbols))


def body_hex(schema: WriterSchema, columns: dict[tuple[str, ...], Column]) -> Column:
    """Hex text of an Avro body; ``columns`` maps each leaf path to a column."""
    parts = []
    for leaf in schema.leaves:
        c = columns[leaf.path]
        if leaf.kind == "string":
            parts.append(string_hex(c))
        elif leaf.kind in ("int", "long"):
            parts.append(zigzag_varint_hex(c))
        elif leaf.kind == "double":
            parts.append(double_hex(c))
        else:
            parts.append(enum_hex(c, leaf.symbols))
    return F.concat(*parts)


def fits_schema(schema: WriterSchema, columns: dict[tuple[str, ...], Column]) -> Column:
    """True when every leaf is present and every enum holds a known symbol."""
    ok = F.lit(True)
    for leaf in schema.leaves:
        c = columns[leaf.path]
        if leaf.kind == "enum":
            ok = ok & enum_fits(c, leaf.symbols)
        else:
            ok = ok & c.isNotNull()
    return ok


def framed(schema: WriterSchema, columns: dict[tuple[str, ...], Column]) -> Column:
    """Framed message bytes: 0x00, 4-byte big-endian schema id, then the body."""
    header = "00" + format(schema.schema_id, "08X")
    return F.unhex(F.concat(F.lit(header), body_hex(schema, columns)))
