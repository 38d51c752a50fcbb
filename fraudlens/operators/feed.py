"""Typing and validation of raw purchase upload lines.

Each text is stripped; missing-value spellings become null; every typed field
follows a strict rule (see fraudlens.functions.parse). A line is judged in one
projection: its first failing field, in a fixed order, is its rejection reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens import schemas
from fraudlens.functions.parse import parse_decimal, parse_integer, parse_timestamp
from fraudlens.functions.text import is_missing_token, strip_ws

# Fields checked for validity, in the order that decides the rejection reason.
CHECK_ORDER = ["user_id", "signup_time", "purchase_time", "purchase_value", "age", "class"]
REQUIRED = {"user_id", "purchase_time", "class"}
VALID_CLASSES = (0, 1)

_PARSERS = {
    "user_id": lambda t: parse_integer(t, "bigint"),
    "signup_time": parse_timestamp,
    "purchase_time": parse_timestamp,
    "purchase_value": parse_decimal,
    "age": lambda t: parse_integer(t, "int"),
    "class": lambda t: parse_integer(t, "int"),
}


def _stripped(c: str) -> Column:
    return strip_ws(F.col(c))


def _present(c: str) -> Column:
    s = _stripped(c)
    return F.when(is_missing_token(s), F.lit(None)).otherwise(s)


def _typed(c: str, present: Column) -> Column:
    return _PARSERS[c](present) if c in _PARSERS else present


def typed_value(c: str) -> Column:
    """The typed value of one feed field: parsed, or the stripped text for text fields."""
    return _typed(c, _present(c))


def type_feed(feed: DataFrame) -> DataFrame:
    """Upload keys plus the eleven fields typed; no line is dropped."""
    return feed.select(*schemas.FEED_KEYS,
                       *[typed_value(c).alias(c) for c in schemas.PURCHASE_COLUMNS])


def first_arrivals(lines: DataFrame) -> DataFrame:
    """The purchases that lines report, each once, however often it was uploaded."""
    return lines.select(*schemas.PURCHASE_COLUMNS).dropDuplicates()


def coerce_timestamps(feed: DataFrame) -> DataFrame:
    """Parse the text columns whose name holds 'time' or 'date' (any case) into timestamps."""
    time_cols = [c for c, t in feed.dtypes
                 if t == "string" and ("time" in c.lower() or "date" in c.lower())]
    return feed.select("upload_id", "line_no",
                       *[parse_timestamp(_stripped(c)).alias(c) for c in time_cols])


def _failure(c: str) -> Column:
    """Whether a typed field fails, told from its value and whether its text is there."""
    value = F.col(c)
    fail = F.col(f"_has_{c}") & value.isNull()
    if c in REQUIRED:
        fail = fail | value.isNull()
    if c == "class":
        fail = fail | (value.isNotNull() & ~value.isin(*VALID_CLASSES))
    return fail


def judge_feed(feed: DataFrame) -> DataFrame:
    """Typed lines plus `reason`: the first failing field's name, null for accepted lines.

    Each text is stripped once and parsed once. The typed line leaves `inline` as a whole, so that a later
    filter on `reason` looks at its values instead of parsing the texts again for every mention.
    """
    present = feed.select(*schemas.FEED_KEYS, *[_present(c).alias(c) for c in schemas.PURCHASE_COLUMNS])
    line = F.struct(*schemas.FEED_KEYS, *[_typed(c, F.col(c)).alias(c) for c in schemas.PURCHASE_COLUMNS],
                    *[F.col(c).isNotNull().alias(f"_has_{c}") for c in CHECK_ORDER])
    typed = present.select(F.inline(F.array(line)))
    reason = F.lit(None).cast("string")
    for c in reversed(CHECK_ORDER):
        reason = F.when(_failure(c), F.lit(c)).otherwise(reason)
    return typed.select(*schemas.FEED_KEYS, *schemas.PURCHASE_COLUMNS, reason.alias("reason"))


def accepted_lines(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNull()).drop("reason")


def rejected_lines(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNotNull()).select("upload_id", "line_no", "reason")


def as_history_rows(lines: DataFrame) -> DataFrame:
    """Accepted lines shaped like cleaned purchases: complete rows only, age and class double."""
    cols = [F.col(c).cast("double").alias(c) if c in ("age", "class") else F.col(c)
            for c in schemas.PURCHASE_COLUMNS]
    shaped = lines.select(*cols)
    complete = F.lit(True)
    for c in schemas.PURCHASE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return shaped.where(complete)


def new_history_rows(history: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct complete lines not already in the history (anti-join on all eleven fields)."""
    candidates = as_history_rows(lines).dropDuplicates()
    return candidates.join(history.select(*schemas.PURCHASE_COLUMNS), schemas.PURCHASE_COLUMNS, "left_anti")
