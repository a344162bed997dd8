"""Column expressions: coercion, tags, labels, time buckets and geometry maths.

Every function maps Columns to a Column, so Catalyst can fold, push down and
code-generate them; none runs Python per row.
"""

from cartolog.functions.coerce import (
    double_or_zero,
    int_or_zero,
    is_decimal_text,
    is_integer_text,
    parse_utc,
)
from cartolog.functions.labels import (
    EDITOR_RULES,
    HOST_FAMILY_PREFIXES,
    editor_label,
    host_family,
    host_label,
    normalize_host,
)
from cartolog.functions.tags import drop_keys, has_key, tag, tag_lower, tags_from_entries
from cartolog.functions.timefn import month_of, months_between_whole, year_of

__all__ = [
    "EDITOR_RULES",
    "HOST_FAMILY_PREFIXES",
    "double_or_zero",
    "drop_keys",
    "editor_label",
    "has_key",
    "host_family",
    "host_label",
    "int_or_zero",
    "is_decimal_text",
    "is_integer_text",
    "month_of",
    "months_between_whole",
    "normalize_host",
    "parse_utc",
    "tag",
    "tag_lower",
    "tags_from_entries",
    "year_of",
]
