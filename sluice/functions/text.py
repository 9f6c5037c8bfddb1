"""Column-level text functions.

All of these are built from Spark SQL expressions, so they run inside
whole-stage code generation and never call Python per row.

Binary payloads are handled with an ISO-8859-1 round trip: decoding bytes as
ISO-8859-1 maps every byte to exactly one character, so string functions such
as ``split`` and ``btrim`` can cut the bytes and ``encode`` restores them
unchanged, invalid UTF-8 included.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters: space, tab, LF, CR, vertical tab, form feed.
ASCII_SPACE = " \t\n\r\x0b\x0c"

# The UTF-8 byte-order mark (EF BB BF) as it reads after an ISO-8859-1 decode.
_BOM_LATIN1 = "ï»¿"

# A 64-bit integer as text: optional surrounding spaces, optional sign, digits.
_LONG_TEXT = r"^ *[+-]?[0-9]+ *\z"

# A calendar date written d-MM-yyyy: one- or two-digit day, two-digit month, four-digit year.
_DMY_TEXT = r"^[0-9]{1,2}-[0-9]{2}-[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bytes_to_latin1(c: Column | str) -> Column:
    """Binary to a string with one character per byte (lossless)."""
    return F.decode(_col(c), "ISO-8859-1")


def latin1_to_bytes(c: Column | str) -> Column:
    """Inverse of :func:`bytes_to_latin1`."""
    return F.encode(_col(c), "ISO-8859-1")


def strip_one_cr(c: Column | str) -> Column:
    """Remove a single trailing carriage return, if present."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def strip_ascii_space(c: Column | str) -> Column:
    """Remove ASCII white space at both ends (not inside)."""
    return F.btrim(_col(c), F.lit(ASCII_SPACE))


def strip_bom(c: Column | str) -> Column:
    """Remove a leading UTF-8 byte-order mark from ISO-8859-1 decoded text."""
    return F.regexp_replace(_col(c), "^" + _BOM_LATIN1, "")


def split_fields(c: Column | str, sep: str = ",") -> Column:
    """Split at every separator; no quoting, no trimming, empty fields kept."""
    return F.split(_col(c), re.escape(sep), -1)


def field_at(fields: Column | str, index: int) -> Column:
    """Zero-based field of a split record, or null when the record is short."""
    return F.get(_col(fields), index)


def is_strict_long(c: Column | str) -> Column:
    """True when the text is a 64-bit integer: sign and surrounding spaces allowed.

    Rejects ``1.5``, ``39.00``, empty text and values outside the 64-bit range.
    """
    c = _col(c)
    return F.coalesce(c.rlike(_LONG_TEXT) & F.trim(c).try_cast("long").isNotNull(), F.lit(False))


def parse_strict_long(c: Column | str) -> Column:
    """The 64-bit value of text accepted by :func:`is_strict_long`, else null."""
    c = _col(c)
    return F.when(c.rlike(_LONG_TEXT), F.trim(c).try_cast("long"))


def parse_dmy_date(c: Column | str) -> Column:
    """A real calendar date written d-MM-yyyy, else null (``31-02-2026`` is null)."""
    c = _col(c)
    return F.when(c.rlike(_DMY_TEXT), F.try_to_date(c, "d-MM-yyyy"))


def cut_lines(text: Column | str) -> Column:
    """Lines of ISO-8859-1 decoded file text.

    Lines end at LF, CR or CRLF and the end mark is dropped; a leading
    byte-order mark is removed; a final end mark does not start an empty
    line; empty text has no lines.
    """
    body = strip_bom(_col(text))
    body = F.regexp_replace(body, r"(\r\n|\r|\n)\z", "")
    no_lines = (F.length(_col(text)) == 0) | (F.length(strip_bom(_col(text))) == 0)
    return F.when(no_lines, F.array().cast("array<string>")).otherwise(F.split(body, r"\r\n|\r|\n", -1))


def cut_lines_keep_ends(text: Column | str) -> Column:
    """Pieces of ISO-8859-1 decoded text cut after every LF, end bytes kept.

    The last piece may lack an LF; empty text has no pieces.
    """
    pieces = F.split(_col(text), r"(?<=\n)", -1)
    return F.filter(pieces, lambda p: F.length(p) > 0)


def repair_utf8(c: Column | str) -> Column:
    """Bytes decoded as UTF-8 with each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def append_field(fields: Column | str, value: Column | str) -> Column:
    """A split record with ``value`` rendered as text and added as the last field."""
    return F.array_append(_col(fields), _col(value).cast("string"))


def render_pair(key: Column | str, value: Column | str) -> Column:
    """Text of a (text, integer) pair in Python tuple notation: ``('STR_1', 207)``."""
    return F.format_string("('%s', %d)", _col(key), _col(value))


def render_list(fields: Column | str) -> Column:
    """Text of a list of strings in Python list notation: ``['a', 'b']``."""
    return F.concat(F.lit("['"), F.array_join(_col(fields), "', '"), F.lit("']"))


def utc_day(epoch_seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(epoch_seconds) / 86400).cast("int"))


def utc_hour(epoch_seconds: Column | str) -> Column:
    """Epoch seconds truncated to the UTC hour, as a timestamp."""
    s = _col(epoch_seconds)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(3600)))


def evaluate_once(df, columns: dict[str, Column]):
    """Add ``columns`` to ``df``, each evaluated exactly once per row.

    Filters on derived columns are normally rewritten in terms of the
    expressions beneath them and pushed towards the scan, which repeats an
    expensive parse for every condition that uses it.  A one-row generator
    (``inline`` of a one-element array) is a boundary the optimizer does not
    rewrite through, so the columns it yields are computed once and then
    only referenced.
    """
    row = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(row)))
