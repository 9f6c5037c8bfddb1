"""Sales record parsing and validation, shared by messages and export files.

A sale is ``store_id,store_location,product_id,product_category,pieces,
buy_rate,sell_price,unix_ts``.  Bytes are stripped of ASCII white space at
both ends, must be valid UTF-8, and are split at every comma.  A valid sale has
exactly eight fields whose last four are 64-bit integers (optional sign and
surrounding spaces).  Profit is ``(sell_price - buy_rate) * pieces``; event
time is ``unix_ts`` in epoch seconds.

Byte handling stays on the JVM: the payload is viewed as ISO-8859-1 text (one
character per byte) for stripping, and as UTF-8 only after validation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import (
    bytes_to_latin1,
    evaluate_once,
    field_at,
    latin1_to_bytes,
    parse_strict_long,
    split_fields,
    strip_ascii_space,
)

# A header line or payload starts with this text.
SALES_HEADER_PREFIX = "Store_id,"

# Reasons a message or line is not a valid sale, in the order they are checked.
INVALID_UTF8 = "invalid_utf8"
FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"

SALE_FIELDS = ["store_id", "store_location", "product_id", "product_category"]
SALE_NUMBERS = ["pieces", "buy_rate", "sell_price", "unix_ts"]
SALE_COLUMNS = SALE_FIELDS + SALE_NUMBERS + ["event_ts", "profit"]

# Largest epoch second a microsecond timestamp can hold.
_MAX_EPOCH_SECONDS = 9_223_372_036_854


def stripped_bytes(payload: Column | str) -> Column:
    """Payload bytes without ASCII white space at either end."""
    col = F.col(payload) if isinstance(payload, str) else payload
    return latin1_to_bytes(strip_ascii_space(bytes_to_latin1(col)))


def parse_sale_text(df: DataFrame, raw: str) -> DataFrame:
    """Classify the sale bytes in binary column ``raw``.

    Adds ``stripped`` (binary), ``is_header``, ``is_blank``, ``reason`` (null
    for a valid sale), the typed sale columns and ``profit``.  A sale whose
    profit overflows 64 bits, or whose time no timestamp can hold, is a
    ``bad_number``.  The
    parse runs once per row; see :func:`evaluate_once`.
    """
    cut = evaluate_once(df, {"_stripped": stripped_bytes(raw)})
    text = F.col("_stripped").cast("string")
    cut = evaluate_once(cut, {"_text": F.when(F.is_valid_utf8(text), text)})
    cut = evaluate_once(cut, {
        "_fields": split_fields("_text"),
        "is_header": F.coalesce(F.col("_text").startswith(SALES_HEADER_PREFIX), F.lit(False)),
        "is_blank": F.length("_stripped") == 0,
    })
    numbers = {name: parse_strict_long(field_at("_fields", 4 + i)) for i, name in enumerate(SALE_NUMBERS)}
    cut = evaluate_once(cut, {f"_{name}": expr for name, expr in numbers.items()})
    numbers_ok = F.lit(True)
    for name in SALE_NUMBERS:
        numbers_ok = numbers_ok & F.col(f"_{name}").isNotNull()
    # Profit and event time must be representable too (64-bit, microsecond timestamps).
    profit = F.try_multiply(F.try_subtract("_sell_price", "_buy_rate"), "_pieces")
    in_range = F.abs("_unix_ts") <= F.lit(_MAX_EPOCH_SECONDS)
    cut = evaluate_once(cut, {"_profit": profit})
    reason = (F.when(F.col("_fields").isNull(), F.lit(INVALID_UTF8))
              .when(F.size("_fields") != 8, F.lit(FIELD_COUNT))
              .when(~numbers_ok | F.col("_profit").isNull() | ~in_range, F.lit(BAD_NUMBER)))
    typed = [field_at("_fields", i).alias(SALE_FIELDS[i]) for i in range(4)]
    typed += [F.col(f"_{name}").alias(name) for name in SALE_NUMBERS]
    return cut.select(*df.columns, F.col("_stripped").alias("stripped"), "is_header", "is_blank",
                      reason.alias("reason"), *typed, F.col("_profit").alias("profit"))


def with_profit(df: DataFrame) -> DataFrame:
    """Add ``event_ts`` (unix_ts as epoch seconds); ``profit`` comes from the parse.

    Apply to valid rows only.
    """
    in_range = F.abs("unix_ts") <= F.lit(_MAX_EPOCH_SECONDS)
    return df.withColumn("event_ts", F.when(in_range, F.timestamp_seconds("unix_ts")))


def with_location(df: DataFrame, raw: str) -> DataFrame:
    """Add ``location``: the second comma field of the stripped, valid UTF-8 bytes
    of ``raw`` (null when undecodable or without a comma)."""
    stripped = stripped_bytes(raw).cast("string")
    fields = split_fields(F.when(F.is_valid_utf8(stripped), stripped))
    return evaluate_once(df, {"location": field_at(fields, 1)})
