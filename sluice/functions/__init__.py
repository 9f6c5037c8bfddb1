"""Column functions: text cutting, strict number and date parsing, rendering."""

from sluice.functions.text import (
    ASCII_SPACE,
    append_field,
    bytes_to_latin1,
    cut_lines,
    cut_lines_keep_ends,
    field_at,
    is_strict_long,
    latin1_to_bytes,
    parse_dmy_date,
    parse_strict_long,
    render_list,
    render_pair,
    repair_utf8,
    split_fields,
    strip_ascii_space,
    strip_bom,
    strip_one_cr,
    utc_day,
    utc_hour,
)

__all__ = [
    "ASCII_SPACE", "append_field", "bytes_to_latin1", "cut_lines", "cut_lines_keep_ends", "field_at",
    "is_strict_long", "latin1_to_bytes", "parse_dmy_date", "parse_strict_long", "render_list",
    "render_pair", "repair_utf8", "split_fields", "strip_ascii_space", "strip_bom",
    "strip_one_cr", "utc_day", "utc_hour",
]
