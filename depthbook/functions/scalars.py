"""Column expressions shared by the operators: numeric reading of price and
quantity text, zero tests, time buckets, UTC days, interval texts and level text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
# Epoch milliseconds of the years 1 to 9999, the days that a DATE can hold.
_FIRST_DAY_MS, _LAST_DAY_MS = -62_135_596_800_000, 253_402_300_799_999

# Interval text handling: the base message cadence of the archives and the unit
# suffixes with their length in milliseconds.
BASE_INTERVAL_MS = 200
INTERVAL_UNITS = {"ms": 1, "s": 1_000, "m": 60_000, "h": 3_600_000}


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def num(c) -> Column:
    """Numeric value of a text, NULL when it does not read as a number."""
    return col(c).try_cast("double")


def sort_price(c) -> Column:
    """Ranking value of a price text: its number, or 0.0 when not numeric."""
    return F.coalesce(num(c), F.lit(0.0))


def is_zero_qty(c) -> Column:
    """True when a quantity text reads as a number equal to zero (it deletes a level)."""
    return F.coalesce(num(c) == F.lit(0.0), F.lit(False))


def bucket_start(ts, interval_ms: int) -> Column:
    """Floor of ``ts`` to a multiple of ``interval_ms`` (floor, also for negative ts)."""
    t = col(ts)
    return t - F.pmod(t, F.lit(int(interval_ms)))


def utc_day(ms) -> Column:
    """UTC calendar day of epoch milliseconds, independent of the session time zone.

    NULL before the year 1 and after the year 9999.
    """
    m = F.when(col(ms).between(_FIRST_DAY_MS, _LAST_DAY_MS), col(ms))
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(m / F.lit(MS_PER_DAY)).cast("int"))


def day_start_ms(d) -> Column:
    """Epoch milliseconds of 00:00 UTC of a date."""
    return F.datediff(col(d), F.lit("1970-01-01").cast("date")).cast("bigint") * F.lit(MS_PER_DAY)


def epoch_ms_of_local(name: str) -> Column:
    """Epoch milliseconds (truncated) of a zone-less timestamp column, read as UTC."""
    return F.expr(f"timestampdiff(MILLISECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', "
                  f"CAST(`{name}` AS TIMESTAMP_NTZ))")


def trimmed(c) -> Column:
    """Text without white space of any kind at either end."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def clean_symbol(c) -> Column:
    """Symbol text as used for matching: trimmed and upper-cased."""
    return F.upper(trimmed(c))


def symbol_list(c) -> Column:
    """Comma list of symbols -> distinct trimmed, upper-cased, non-empty items in order."""
    items = F.transform(F.split(col(c), ","), clean_symbol)
    return F.array_distinct(F.filter(items, lambda x: x != F.lit("")))


def interval_fields(text) -> dict[str, Column]:
    """Parse an interval text into ``ms``, ``label`` and ``ok`` columns.

    Trimmed and lower-cased; empty or ``raw`` is the 200 ms base cadence labelled
    ``raw``; otherwise a decimal number with suffix ms, s, m or h. Milliseconds are
    computed in exact decimal arithmetic and rounded down; the label is the number
    without trailing zeros or point followed by the suffix. Unknown suffixes,
    unreadable numbers and non-positive results give ``ok`` false.
    """
    t = F.lower(trimmed(text))
    is_raw = t.isin("", "raw")
    pattern = r"^([0-9]+\.?[0-9]*|\.[0-9]+)(ms|s|m|h)$"
    number = F.regexp_extract(t, pattern, 1)
    suffix = F.regexp_extract(t, pattern, 2)
    amount = number.try_cast("decimal(38,10)")
    unit = F.when(suffix == "ms", F.lit(1))
    for name, mult in INTERVAL_UNITS.items():
        if name != "ms":
            unit = unit.when(suffix == name, F.lit(mult))
    raw_ms = F.floor(amount * unit.cast("decimal(38,10)")).try_cast("bigint")
    good = (~is_raw) & (number != "") & amount.isNotNull() & (raw_ms > 0)
    text_num = amount.cast("string")
    short = F.regexp_replace(F.regexp_replace(text_num, "0+$", ""), r"\.$", "")
    ms = F.when(is_raw, F.lit(BASE_INTERVAL_MS).cast("bigint")).when(good, raw_ms)
    label = F.when(is_raw, F.lit("raw")).when(good, F.concat(short, suffix))
    ok = F.coalesce(is_raw | good, F.lit(False))
    return {"ms": ms, "label": label, "ok": ok}


def parse_interval(text: str) -> tuple[int, str]:
    """Driver-side interval argument: ``'1m'`` -> ``(60000, '1m')``; raises on bad text."""
    from decimal import Decimal, InvalidOperation
    import re

    t = (text or "").strip().lower()
    if t in ("", "raw"):
        return BASE_INTERVAL_MS, "raw"
    m = re.fullmatch(r"([0-9]+\.?[0-9]*|\.[0-9]+)(ms|s|m|h)", t)
    if not m:
        raise ValueError(f"invalid interval {text!r}: use a number with ms, s, m or h")
    try:
        amount = Decimal(m.group(1))
    except InvalidOperation as exc:
        raise ValueError(f"invalid interval {text!r}") from exc
    ms = int(amount * INTERVAL_UNITS[m.group(2)])
    if ms <= 0:
        raise ValueError(f"interval {text!r} must be greater than zero")
    digits = format(amount, "f")
    if "." in digits:
        digits = digits.rstrip("0").rstrip(".")
    return ms, f"{digits}{m.group(2)}"


def encode_pairs(c) -> Column:
    """Render a list of ``[price, qty]`` text pairs as ``[["p", "q"], ["p", "q"]]``.

    Brackets, each text double-quoted, elements separated by a comma and one space,
    the stored text format of book levels. A NULL list renders ``[]``. Texts are
    written as they are; prices and quantities need no JSON escaping.
    """
    levels = F.coalesce(col(c), F.array().cast("array<array<string>>"))
    return F.concat(F.lit("["), F.array_join(F.transform(
        levels, lambda x: F.concat(F.lit('["'), F.get(x, 0), F.lit('", "'), F.get(x, 1), F.lit('"]'))), ", "),
        F.lit("]"))
