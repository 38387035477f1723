"""Plain-Python codecs written straight from the message format rules.

Used only to check the Spark jobs row by row on small tables.
"""

from __future__ import annotations

import json
import math
import struct

ORDER_FIELDS = ["id", "customerId", "state", "product", "quantity", "price"]
STATES = ["Created", "Validated", "Failed", "Shipped"]
PRODUCTS = ["Jumpers", "Underpants", "Stockings"]


class Bad(Exception):
    pass


def leaves(doc, named=None):
    named = {} if named is None else named
    if isinstance(doc, str):
        if doc in named:
            return leaves(named[doc], named)
        return [doc]
    if doc["type"] == "record":
        named[doc["name"]] = doc
        named[doc.get("namespace", "") + "." + doc["name"]] = doc
        out = []
        for f in doc["fields"]:
            out += [(f["name"],) + (x if isinstance(x, tuple) else (x,))
                    for x in leaves(f["type"], named)]
        return out
    if doc["type"] == "enum":
        named[doc["name"]] = doc
        return [("enum", tuple(doc["symbols"]))]
    return leaves(doc["type"], named)


def read_varint(buf, pos):
    raw, shift = 0, 0
    for k in range(10):
        if pos >= len(buf):
            raise Bad("truncated")
        b = buf[pos]
        pos += 1
        raw |= (b & 0x7F) << shift
        shift += 7
        if b < 0x80:
            return (raw >> 1) ^ -(raw & 1), pos
    raise Bad("varint too long")


def decode_body(body, spec):
    """spec: list of (name, kind) / (name, 'enum', symbols) for top-level leaves."""
    pos, out = 0, {}
    for leaf in spec:
        name, kind = leaf[0], leaf[1]
        if kind == "string":
            n, pos = read_varint(body, pos)
            if n < 0 or pos + n > len(body):
                raise Bad("truncated string")
            out[name] = body[pos:pos + n].decode("utf-8")
            pos += n
        elif kind in ("int", "long"):
            v, pos = read_varint(body, pos)
            if kind == "int" and not -(1 << 31) <= v < (1 << 31):
                raise Bad("int range")
            out[name] = v
        elif kind == "double":
            if pos + 8 > len(body):
                raise Bad("truncated double")
            out[name] = struct.unpack("<d", body[pos:pos + 8])[0]
            pos += 8
        elif kind == "enum":
            v, pos = read_varint(body, pos)
            if not 0 <= v < len(leaf[2]):
                raise Bad("enum index")
            out[name] = leaf[2][v]
    if pos != len(body):
        raise Bad("trailing bytes")
    return out


def flat_spec(schema_json):
    spec = []
    for leaf in leaves(json.loads(schema_json)):
        if len(leaf) >= 3 and leaf[-2] == "enum":
            spec.append(("_".join(leaf[:-2]), "enum", leaf[-1]))
        else:
            spec.append(("_".join(leaf[:-1]), leaf[-1]))
    return spec


def decode_framed(value, registry, subject):
    """(fields, None) or (None, reason) for one framed message."""
    if value is None:
        return None, "null_value"
    value = bytes(value)
    if len(value) < 5:
        return None, "too_short"
    if value[0] != 0:
        return None, "bad_magic"
    sid = int.from_bytes(value[1:5], "big")
    if sid not in registry:
        return None, "unknown_schema"
    subj, text = registry[sid]
    if subj != subject:
        return None, "wrong_subject"
    try:
        return decode_body(value[5:], flat_spec(text)), None
    except (Bad, UnicodeDecodeError):
        return None, "bad_body"


def zigzag(n):
    z = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        if z >= 0x80:
            out.append((z & 0x7F) | 0x80)
            z >>= 7
        else:
            out.append(z)
            return bytes(out)


def encode_body(values, spec):
    out = bytearray()
    for leaf in spec:
        name, kind = leaf[0], leaf[1]
        v = values[name]
        if kind == "string":
            data = v.encode("utf-8")
            out += zigzag(len(data)) + data
        elif kind in ("int", "long"):
            out += zigzag(v)
        elif kind == "double":
            out += b"\x00\x00\x00\x00\x00\x00\xf8\x7f" if math.isnan(v) else struct.pack("<d", v)
        else:
            out += zigzag(leaf[2].index(v))
    return bytes(out)


def shortest_decimal(x: float) -> str:
    """Shortest round-trip decimal, plain notation, one digit after the point."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    r = repr(x)
    if "e" in r or "E" in r:
        from decimal import Decimal
        d = format(Decimal(r), "f")
        r = d if "." in d else d + ".0"
    if "." not in r:
        r += ".0"
    return r


class _Dup(Exception):
    pass


def _no_nan(token):
    raise ValueError("not standard JSON: " + token)


def json_reason(value):
    """(fields, None) or (None, reason) for one plain-JSON order message."""
    if value is None:
        return None, "null_value"
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None, "not_utf8"
    try:
        dec = json.JSONDecoder(parse_constant=_no_nan)
        obj, end = dec.raw_decode(text.lstrip(" \t\n\r"))
        rest = text.lstrip(" \t\n\r")[end:]
        if rest.strip(" \t\n\r") or not isinstance(obj, dict):
            raise ValueError("trailing")
    except ValueError:
        return None, "not_json"
    if any(obj.get(f) is None for f in ORDER_FIELDS):
        return None, "missing_field"
    q = obj["quantity"]
    if not isinstance(obj["id"], str) or not isinstance(obj["customerId"], str):
        return None, "bad_type"
    if isinstance(q, bool) or not isinstance(q, int) or not -(1 << 31) <= q < (1 << 31):
        return None, "bad_type"
    p = obj["price"]
    if isinstance(p, bool) or not isinstance(p, (int, float)):
        return None, "bad_type"
    if obj["state"] not in STATES or obj["product"] not in PRODUCTS:
        return None, "bad_enum"
    fields = {f: obj[f] for f in ORDER_FIELDS}
    fields["price"] = float(p)
    return fields, None
