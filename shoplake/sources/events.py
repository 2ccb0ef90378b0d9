"""Parsing landed JSON lines into event fields.

A line counts as parsed when it is exactly one JSON object under strict JSON:
no bare NaN or Infinity, no key twice, nothing after the object but white
space.  Each line is read once, in batches, by Python's own JSON decoder, which
gives numbers as they are written.

For every member the parse keeps its JSON type (absent, null, string, number,
boolean, object, array), its string value when it is a string, and typed
number values.  The scans add the text of both measures as written.
"""

from __future__ import annotations

import json
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplake.functions.money import MONEY
from shoplake.functions.text import cut_decimal

# The seven text members of an order event.
TEXT_FIELDS = ("event_id", "order_id", "customer_id", "product_id", "event_time", "ingested_at", "status")
# The two measure members.
MEASURE_FIELDS = ("revenue", "quantity")

# Public columns of the tolerant scan.
SCAN_COLUMNS = ("arrival", "source_file", "line_no", "parsed") + TEXT_FIELDS + ("revenue_json", "quantity_json")

# The parts of a JSON text: strings, brackets, commas, colons, and what lies between.
_PART = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[{}\[\],:]|[^"{}\[\],:]+'


# The letter that stands for a member's JSON type in the parse; an absent member has "-".
_TYPES = {"s": "string", "n": "number", "0": "null", "b": "boolean", "o": "object", "a": "array"}
_MEMBERS = TEXT_FIELDS + MEASURE_FIELDS


def _members(line: Column) -> Column:
    """A letter for each member's type, null if the line does not parse, and the text members that are strings and measures that are strings or numbers.

    What the tasks need is defined inside, so that it travels with the plan.
    """
    names, texts_first = _MEMBERS, len(TEXT_FIELDS)

    class Number(str):
        """A JSON number as written."""

    class Absent:
        """Stands for a member that an object lacks."""

    letters = {str: "s", Number: "n", type(None): "0", bool: "b", dict: "o", list: "a", Absent: "-"}

    def whole_object(pairs: list) -> dict:
        found = dict(pairs)
        if len(found) < len(pairs):
            raise ValueError("a key comes twice")
        return found

    def refuse(constant: str) -> None:
        raise ValueError(constant)

    def texts(values: tuple) -> pa.Array:
        try:
            return pa.array(values, pa.string())
        except UnicodeEncodeError:  # half a surrogate pair, written as an escape
            return pa.array([v if v is None else v.encode("utf-8", "replace").decode() for v in values], pa.string())

    def read(lines: pa.Array) -> pa.Array:
        decode = json.JSONDecoder(object_pairs_hook=whole_object, parse_float=Number, parse_int=Number, parse_constant=refuse).decode
        absent, nothing, rows = Absent(), (None,) * (len(names) + 1), []
        pick, kinds = itemgetter(*names), {}  # lines share few combinations of types
        for text in lines.to_pylist():
            try:
                found = decode(text) if text else None
            except (ValueError, RecursionError):
                found = None
            if type(found) is not dict:
                rows.append(nothing)
                continue
            try:
                values = pick(found)
            except KeyError:
                values = tuple([found.get(name, absent) for name in names])
            types = tuple(map(type, values))
            if types not in kinds:
                kinds[types] = "".join([letters[t] for t in types]), [t is str or (t is Number and i >= texts_first) for i, t in enumerate(types)]
            kind, kept = kinds[types]
            rows.append((kind, *values) if all(kept) else (kind, *[v if k else None for v, k in zip(values, kept)]))
        columns = list(zip(*rows)) or [()] * (len(names) + 1)
        return pa.StructArray.from_arrays([texts(column) for column in columns], ["types", *names])

    kind = StructType([StructField(name, StringType()) for name in ("types", *names)])
    # Spark would repeat a deterministic parse for each filter on a parsed field.
    return F.arrow_udf(read, kind).asNondeterministic()(line)


def _written(line: Column, name: str) -> Column:
    """The value of an object's own member as written, up to where its brackets close."""
    at_key = lambda s, part: (s["depth"] == 1) & s["before"].isin("{", ",") & (part == f'"{name}"')

    def step(s: Column, part: Column) -> Column:
        depth = s["depth"] + F.when(part.isin("{", "["), 1).when(part.isin("}", "]"), -1).otherwise(0)
        ends = (s["stage"] == 2) & ((depth == 0) | ((depth == 1) & (part == ",")))
        stage = (F.when(at_key(s, part), 1).when((s["stage"] == 1) & (part == ":"), 2).when(ends, 3).otherwise(s["stage"]))
        return F.struct(depth.alias("depth"), F.when(F.trim(part) == "", s["before"]).otherwise(part).alias("before"), stage.alias("stage"),
                        F.when((s["stage"] == 2) & ~ends, F.concat(s["text"], part)).otherwise(s["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("before"), F.lit(0).alias("stage"), F.lit("").alias("text"))
    return F.aggregate(F.regexp_extract_all(line, F.lit(_PART), F.lit(0)), start, step, lambda s: F.trim(s["text"], F.lit(" \t\r\n")))


def _with_written_measures(parsed: DataFrame) -> DataFrame:
    """Add ``revenue_json`` and ``quantity_json``; null when the member is absent."""
    for name in MEASURE_FIELDS:
        kind, text = F.col(f"t_{name}"), F.col(f"s_{name}")
        plain = (kind == "string") & ~F.col("line").contains("\\")
        parsed = parsed.withColumn(f"{name}_json", F.when(kind == "number", F.col(f"w_{name}")).when(kind == "null", "null")
                                   .when(plain, F.concat(F.lit('"'), text, F.lit('"'))).when(kind.isNotNull(), _written(F.col("line"), name)))
    return parsed


def parse_events(lines: DataFrame) -> DataFrame:
    """Add the parse result to landed lines.

    Adds ``parsed``, the text members (null when not parsed), and for every member
    ``t_<name>`` (its JSON type, null when absent).  Number members get ``w_revenue``
    and ``w_quantity`` (as written), ``n_revenue`` and ``n_quantity`` (double),
    ``d_revenue`` and ``d_quantity`` (decimals without the digits after the tenth
    place), ``v_revenue`` (decimal(18,2)), ``v_quantity`` (int) and
    ``whole_quantity``, which looks at all digits.
    """
    df = lines.withColumn("_o", _members(F.col("line")))
    member = lambda name: F.col(f"_o.{name}")
    letter = lambda name: F.substring(member("types"), _MEMBERS.index(name) + 1, 1)
    out = [F.col(c) for c in lines.columns] + [member("types").isNotNull().alias("parsed")]
    out += [member(name).alias(name) for name in TEXT_FIELDS]
    # One lookup for each member keeps the generated code small enough to be compiled.
    words = F.create_map(*[F.lit(part) for pair in _TYPES.items() for part in pair])
    out += [F.try_element_at(words, letter(name)).alias(f"t_{name}") for name in _MEMBERS]
    for name in MEASURE_FIELDS:
        out += [F.when(letter(name) == "n", member(name)).alias(f"w_{name}"), F.when(letter(name) == "s", member(name)).alias(f"s_{name}")]
    parsed = df.select(*out)
    for name in MEASURE_FIELDS:
        written = F.col(f"w_{name}")
        parsed = (parsed.withColumn(f"n_{name}", written.try_cast("double"))
                  .withColumn(f"_{name}", F.when(written.contains("e") | written.contains("E"), F.col(f"n_{name}").cast("string")).otherwise(written))
                  .withColumn(f"d_{name}", cut_decimal(F.col(f"_{name}"))))
    whole = ~(F.col("_quantity").contains(".") & F.col("_quantity").rlike(r"^-?[0-9]*\.[0-9]*[1-9][0-9]*\z")) & (F.col("n_quantity") == F.floor("n_quantity"))
    return (parsed.withColumn("v_revenue", F.round(F.col("d_revenue"), 2).try_cast(MONEY))
            .withColumn("v_quantity", F.col("d_quantity").try_cast("int"))
            .withColumn("whole_quantity", whole).drop("_revenue", "_quantity"))


def event_scan_tolerant(lines: DataFrame) -> DataFrame:
    """Every landed line with its position, parse flag and event fields."""
    return _with_written_measures(parse_events(lines)).select(*SCAN_COLUMNS)


def blank(line: Column) -> Column:
    return F.trim(line, F.lit(" \t\r\n")) == ""


MALFORMED_LINE = "malformed JSON line"


def strict_parse(lines: DataFrame) -> DataFrame:
    """:func:`parse_events` of the non-blank lines; a line that does not parse fails the query.

    The failure is raised inside the scan itself, so no partial result is
    returned and nothing downstream runs on a bad input.
    """
    parsed = parse_events(lines.filter(~blank(F.col("line"))))
    checked = parsed.withColumn(
        "parsed",
        F.when(F.col("parsed"), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit(MALFORMED_LINE + " in "), F.col("source_file"),
                                   F.lit(" at line "), F.col("line_no").cast("string")))))
    return checked.filter(F.col("parsed"))


def event_scan_strict(lines: DataFrame) -> DataFrame:
    """Blank lines skipped; any other line that does not parse fails the read."""
    return _with_written_measures(strict_parse(lines)).select(*[c for c in SCAN_COLUMNS if c != "parsed"])
