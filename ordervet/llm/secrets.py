"""Secrets in text: credential patterns and sliding-window entropy.

Everything here is a column expression, so a scan runs inside Spark's own
operators. Positions count code points; a span's end is exclusive.

The work grows with a text's length, also for one string of a million characters or
a text with a hundred thousand secrets: long strings are read in pieces, and results
are gathered in short lists that are joined at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordervet.llm.staging import read_documents

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
SHORTEST_VALUE = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Least entropy, in bits a character, of a window that looks random: for text of
#: hexadecimal digits, and for text that mixes more kinds of characters.
HEX_BITS = 3.0
MIXED_BITS = 3.8
#: Well-known harmless strings: UUIDs, placeholders, alphabets and digit runs.
ALLOWED = (r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
           r"(?i)example|placeholder|changeme|your[-_]?(key|token|secret)",
           r"(?i)abcdefghij|0123456789|1234567890", r"^https?/")


#: Items whose results are gathered in one list, and characters of a piece of text.
_LIST, _PIECE = 64, 512
_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """An expression of a value that is worked out only once."""
    return F.transform(F.array(value), body)[0]


def _empty(array_type: str) -> Column:
    return F.from_json(F.lit("[]"), array_type)


def _gather(items: Column, state: Column, out_type: str, step: Callable[[Column, Column], Column],
            end: Callable[[Column], Column] = lambda done: F.flatten(done["out"])) -> Column:
    """Fold an array into another one.

    `step` gets a struct of `state` and of the array `out` so far, and an item, and returns
    such a struct. `end` gets the last state, with `out` as a list of arrays.
    """
    def run(items: Column) -> Column:
        def some(done: Column, first: Column) -> Column:
            start = F.struct(done["state"].alias("state"), _empty(out_type).alias("out"))
            return F.aggregate(F.slice(items, first, F.lit(_LIST)), start, step, lambda part: F.struct(
                part["state"].alias("state"), F.array_append(done["out"], part["out"]).alias("out")))
        start = F.struct(state.alias("state"), _empty(f"array<{out_type}>").alias("out"))
        return F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_LIST)), start, some, end)
    return _with(items, run)


def _matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern as structs of start, end and found text."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    spans = "array<struct<start:int,end:int,found:string>>"

    def add(done: Column, part: Column) -> Column:
        start = done["state"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["found"].alias("found"))
        return F.struct(end.alias("state"), F.when(part["found"].isNull(), done["out"]).otherwise(
            F.array_append(done["out"], span)).alias("out"))

    return F.when(text.rlike(pattern), _gather(parts, F.lit(0), spans, add)).otherwise(_empty(spans))


def highest_entropy(found: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any window of a string; 0 if it is shorter.

    The string is read in pieces that share all but one character of a window.
    """
    pieces = F.regexp_extract_all(found, F.lit(f"(?s)(?=(.{{1,{_LIST + window - 1}}})).{{1,{_LIST}}}"), F.lit(1))
    return F.coalesce(F.array_max(F.transform(pieces, lambda piece: _highest_entropy(piece, window))), F.lit(0.0))


def _highest_entropy(found: Column, window: int) -> Column:
    """The highest entropy in a short string.

    The window moves by one character. Only the counts of the character that
    leaves and of the one that enters change, and with them the running sum of
    n * log2(n), which gives the entropy.
    """
    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)

    def count(text: Column, character: Column) -> Column:
        return F.length(text) - F.length(F.replace(text, character, F.lit("")))

    def step(done: Column, at: Column) -> Column:
        kept = F.substr(found, F.greatest(at - window + 1, F.lit(1)),
                        F.least(at - 1, F.lit(window - 1)))
        enters = count(kept, F.substr(found, at, F.lit(1)))
        leaves = F.when(at > window, count(kept, F.substr(found, at - window, F.lit(1))))
        total = (done["total"] + weight(enters + 1) - weight(enters)
                 - F.coalesce(weight(leaves + 1) - weight(leaves), F.lit(0.0)))
        bits = F.when(at >= window, F.log2(F.lit(float(window))) - total / window)
        return F.struct(total.alias("total"), F.greatest(done["best"], bits).alias("best"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(1), F.length(found)), start, step, lambda done: done["best"])


def _looks_random(found: Column, allowed: Sequence[str]) -> Column:
    harmless = F.lit(False)
    for pattern in allowed:
        harmless = harmless | found.rlike(pattern)
    limit = F.when(found.rlike("^([0-9a-f]+|[0-9A-F]+)$"), HEX_BITS).otherwise(MIXED_BITS)
    return (found.rlike("[0-9]") & found.rlike("[A-Za-z]") & ~harmless
            & (highest_entropy(found) >= limit))


def _starts_url(text: Column, match: Column) -> Column:
    """Whether a match is what follows the colon of a URL; `//` elsewhere can be base64."""
    return match["found"].startswith("//") & (F.substr(text, match["start"], F.lit(1)) == ":")


def _uncovered(base: Column, likely: Column) -> Column:
    """Those of the `likely` spans that `base` spans, all sorted, do not cover fully.

    In order of their starts, each likely span waits until the next one comes. `at` is how far
    it is covered without a gap, `reach` how far any base span went.
    """
    none = F.lit(None).cast("struct<start:int,kind:int,end:int>")
    last = F.struct(F.lit(2**31 - 1).alias("start"), F.lit(3).alias("kind"), F.lit(2**31 - 1).alias("end"))

    def step(done: Column, span: Column) -> Column:
        state, is_likely = done["state"], span["kind"] == 3
        reach = F.when(is_likely, state["reach"]).otherwise(F.greatest(state["reach"], span["end"]))
        at = (F.when(is_likely, F.greatest(span["start"], state["reach"]))
              .when(span["start"] <= state["at"], F.greatest(state["at"], span["end"])).otherwise(state["at"]))
        waits = F.when(is_likely, span).otherwise(state["waits"])
        found = is_likely & (state["at"] < state["waits"]["end"])
        return F.struct(F.struct(reach.alias("reach"), at.alias("at"), waits.alias("waits")).alias("state"),
                        F.when(found, F.array_append(done["out"], state["waits"])).otherwise(done["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("reach"), F.lit(0).alias("at"), none.alias("waits"))
    return _gather(F.array_sort(F.concat(base, likely, F.array(last))), start, _SPANS, step)


def _unused(documents: DataFrame, name: str) -> str:
    """A column name like `name` that the table does not have."""
    taken = {c.lower() for c in documents.columns}
    while name in taken:
        name += "_"
    return name


def find_secrets(documents: DataFrame, allowed: Sequence[str] = ALLOWED, column: str = "secrets") -> DataFrame:
    """Add `secrets`, the spans of likely secrets in `text`, to each row.

    A span is a struct of `start`, `kind` (an index into KINDS) and `end`, sorted
    in that order. The first three kinds are patterns and always reported.
    Strings with a window of high entropy are added where patterns do not cover
    them fully, unless they start a URL or an expression of the allow-list matches. Null and empty texts
    have no spans. A column of that name is replaced; `column` sets another name.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def spans(found: Column, kind: int) -> Column:
        return F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    assigned = F.filter(_matches(text, ASSIGN), lambda m: F.length(
        F.regexp_extract(m["found"], ASSIGN, 1)) >= SHORTEST_VALUE)
    base = F.concat(spans(assigned, 0), spans(_matches(text, ACCESS), 1), spans(_matches(text, HEX), 2))
    random = F.filter(_matches(text, CANDIDATE), lambda m: ~_starts_url(text, m) & _looks_random(m["found"], allowed))
    likely = _unused(documents, "_likely")
    found = documents.withColumns({column: F.array_sort(base), likely: spans(random, 3)})
    extra = F.when(F.size(likely) > 0, _uncovered(F.col(column), F.col(likely))).otherwise(F.col(likely))
    return found.withColumn(column, F.array_sort(F.concat(column, extra))).drop(likely)


def redact_secrets(documents: DataFrame, allowed: Sequence[str] = ALLOWED,
                   mask: str = "[SECRET]") -> DataFrame:
    """The same rows with a mask in place of each secret in `text`.

    Overlapping spans become one mask. Null texts stay null. All other columns stay as they are.
    """
    text, spans = F.col("text"), _unused(documents, "_secrets")

    def masked(pieces: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / _PIECE).cast("int")
            count = F.ceil(end / _PIECE).cast("int") - first
            near = F.array_join(F.slice(pieces, first + 1, F.greatest(count, F.lit(0))), "")
            return F.substr(near, start - first * _PIECE + 1, end - start)

        def add(done: Column, span: Column) -> Column:
            at = done["state"]
            return F.struct(F.greatest(at, span["end"]).alias("state"), F.when(
                span["start"] >= at, F.array_append(done["out"], F.concat(between(at, span["start"]), F.lit(mask))))
                .otherwise(done["out"]).alias("out"))

        return _gather(F.col(spans), F.lit(0), "array<string>", add, lambda done: F.concat(
            F.array_join(F.flatten(done["out"]), ""), between(done["state"], F.length(text))))

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PIECE}}}"), F.lit(0))
    return (find_secrets(documents, allowed, spans)
            .withColumn("text", F.when(F.size(spans) > 0, _with(pieces, masked)).otherwise(text))
            .select(*documents.columns))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"])), ",")


def secret_spans_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents: counts by kind, and spans as kind:start:end."""
    found = find_secrets(read_documents(spark, folder).select("doc_id", "text"))
    counts = [F.expr(f"bigint(size(filter(secrets, s -> s.kind = {k}))) AS n_{KINDS[k]}")
              for k in range(3)]
    return found.select("doc_id", *counts, F.sha2(_listed(
        F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"))
