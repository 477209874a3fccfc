"""Parsing of archive lines: the lenient replay view and the strict flat view.

Each line is parsed once into a VARIANT; its fields are read from it with one
``try_variant_get`` so missing keys, JSON nulls, wrong kinds and 64-bit overflow
are told apart without a Python round trip. Bare JSON numbers inside level lists
are quoted first so a numeric price keeps the text it was written with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS_TYPE = "array<array<string>>"
_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# A bare number directly inside a list: after '[' or ',' and before ',' or ']'.
_BARE_NUMBER = r"([\[,]\s*)(-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)(?=\s*[,\]])"

_LINE_SHAPE = ("struct<ts:variant,cts:variant,type:variant,"
               f"data:struct<u:variant,seq:variant,b:{LEVELS_TYPE},a:{LEVELS_TYPE}>>")

LINE_KEYS = ("line_id", "file_id", "symbol", "file_date", "path", "line_no")


def quote_bare_numbers(line: Column) -> Column:
    """Quote numbers that stand directly in a JSON list, keeping their written text.

    Cut at its quotation marks, a line is outside and inside of strings in turn; only
    the parts outside change. Escaped characters are hidden while it is cut.
    """
    hidden = F.replace(F.replace(line, F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02"))
    parts = F.transform(F.split(hidden, '"'), lambda part, i: F.when(
        i % 2 == 0, F.regexp_replace(part, _BARE_NUMBER, '$1"$2"')).otherwise(part))
    return F.replace(F.replace(F.array_join(parts, '"'), F.lit("\x02"), F.lit('\\"')), F.lit("\x01"), F.lit("\\\\"))


def with_parsed_json(df: DataFrame, text: str, **shapes: str) -> DataFrame:
    """Parse the column ``text`` once and add a column per shape, a DDL struct of the JSON object's fields.

    A struct is NULL when the text isn't an object. ``__json`` holds the parsed text as the only
    element of a list, NULL when it isn't JSON; the list rejects anything behind the value. Only a
    valid line that has bare numbers in a list is parsed again, with those numbers quoted.

    All fields of a shape are read in one pass. The values come out of one-element ``explode``s.
    Catalyst never pushes a predicate on a generator's output below the generator, so a later filter
    on a parsed field (say, the message type) reads the parsed value instead of having the parse
    inlined into the pushed-down predicate and run again for each use.
    """
    def listed(value: Column) -> Column:
        return F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))

    single = (F.btrim(F.col(text), F.lit(" \t\r\n")) != "") & F.try_variant_get("__listed", "$[1]", "variant").isNull()
    value = F.when(single, F.when(F.col("__listed").isNotNull() & F.col(text).rlike(_BARE_NUMBER),
                                  listed(quote_bare_numbers(F.col(text)))).otherwise(F.col("__listed")))
    parsed = (df.select("*", F.explode(F.array(listed(F.col(text)))).alias("__listed"))
              .select(*df.columns, F.explode(F.array(value)).alias("__json")))
    fields = F.struct(*[F.try_variant_get("__json", "$[0]", shape).alias(name) for name, shape in shapes.items()])
    return parsed.select("*", F.explode(F.array(fields)).alias("__fields")).select(*parsed.columns, "__fields.*")


def integer_field(x: Column) -> Column:
    """Integer value of a VARIANT; NULL when missing, null, not an integer or beyond 64 bits."""
    return F.when(F.schema_of_variant(x).isin(*_INTEGER_KINDS), F.try_variant_get(x, "$", "bigint"))


def text_field(x: Column) -> Column:
    return F.when(~F.is_variant_null(x), F.try_variant_get(x, "$", "string"))


def not_a_list(levels: Column, path: str) -> Column:
    """True where ``levels``, read from ``path`` of the object, are NULL for a value that is there and isn't a list."""
    x = F.try_variant_get("__json", f"$[0].{path}", "variant")
    return levels.isNull() & x.isNotNull() & ~F.coalesce(F.is_variant_null(x), F.lit(False))


def depth_fields(lines: DataFrame) -> DataFrame:
    """Lenient message fields of every archive line (one row per input row).

    Output keeps the line keys and adds ``is_json, is_object, ts, cts, type, u, seq,
    b, a`` plus the flags the replay and reports use: ``is_null_line, is_blank,
    b_not_list, a_not_list, b_non_pair, a_non_pair, has_ts, has_type, has_u, has_seq``.
    """
    parsed = with_parsed_json(lines, "line", __v=_LINE_SHAPE)
    line, v, data = F.col("line"), F.col("__v"), F.col("__v.data")

    def non_pair(levels: Column) -> Column:
        return F.coalesce(F.exists(levels, lambda e: e.isNull() | (F.size(e) != 2)), F.lit(False))

    return parsed.select(
        *[c for c in lines.columns if c != "line"], line.isNull().alias("is_null_line"),
        (line.isNotNull() & (F.trim(line) == "")).alias("is_blank"), F.col("__json").isNotNull().alias("is_json"),
        v.isNotNull().alias("is_object"),
        integer_field(v["ts"]).alias("ts"),
        integer_field(v["cts"]).alias("cts"),
        text_field(v["type"]).alias("type"),
        integer_field(data["u"]).alias("u"),
        integer_field(data["seq"]).alias("seq"),
        data["b"].alias("b"), data["a"].alias("a"),
        not_a_list(data["b"], "data.b").alias("b_not_list"), not_a_list(data["a"], "data.a").alias("a_not_list"),
        non_pair(data["b"]).alias("b_non_pair"), non_pair(data["a"]).alias("a_non_pair"),
        v["ts"].isNotNull().alias("has_ts"), v["type"].isNotNull().alias("has_type"),
        data["u"].isNotNull().alias("has_u"), data["seq"].isNotNull().alias("has_seq"),
    )


def parse_depth_lines(lines: DataFrame) -> DataFrame:
    """Public lenient parse: one row per archive line with message fields or NULLs."""
    return depth_fields(lines).select(
        "line_id", "file_id", "line_no", "is_json", "is_object", "ts", "cts", "type", "u", "seq",
        "b", "a")


def strict_outcome(fields: DataFrame) -> DataFrame:
    """Classify lines under the strict flat rules: ok, decode_error, json_error, missing_key.

    ``missing`` lists the absent required keys among ts, type, data.u, data.seq.
    """
    missing = F.filter(F.array(
        F.when(~F.col("has_ts"), F.lit("ts")), F.when(~F.col("has_type"), F.lit("type")),
        F.when(~F.col("has_u"), F.lit("data.u")), F.when(~F.col("has_seq"), F.lit("data.seq"))),
        lambda x: x.isNotNull())
    outcome = (F.when(F.col("is_null_line"), F.lit("decode_error"))
                .when(~F.col("is_object"), F.lit("json_error"))
                .when(F.size(missing) > 0, F.lit("missing_key"))
                .otherwise(F.lit("ok")))
    return fields.withColumn("outcome", outcome).withColumn(
        "missing", F.when(F.col("outcome") == "missing_key", missing)
                    .otherwise(F.array().cast("array<string>")))


def flatten_depth_strict(lines: DataFrame) -> DataFrame:
    return strict_outcome(depth_fields(lines)).select("line_id", "file_id", "line_no", "outcome",
                                                      "missing")


def flat_rows(fields: DataFrame) -> DataFrame:
    """Typed flat message rows of the lines that strictly parse (``fields`` from ``depth_fields``)."""
    empty = F.array().cast(LEVELS_TYPE)
    return (strict_outcome(fields).where(F.col("outcome") == "ok")
            .select("file_id", "line_no", "symbol", "file_date", "ts", "cts", "type", "u", "seq",
                    F.when(F.col("b_not_list"), F.lit(None).cast(LEVELS_TYPE))
                     .otherwise(F.coalesce("b", empty)).alias("bids"),
                    F.when(F.col("a_not_list"), F.lit(None).cast(LEVELS_TYPE))
                     .otherwise(F.coalesce("a", empty)).alias("asks")))
