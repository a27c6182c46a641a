"""Fields pulled out of the raw event payload text.

The payload of a booking looks like ``{"<venue category>":{"id":"<order id>"}}``. It is matched as
text, never parsed, so that odd payloads behave predictably: the patterns are greedy, case- and
whitespace-sensitive, and line breaks match like any other character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order id: from the first digit that directly follows `":"` up to the last double quote after it.
ORDER_ID_PATTERN = r'(?s)":"([0-9].*)"'
# Venue category: from just after the first `{"` up to the last `":{` of the text.
SPHERE_PATTERN = r'(?s)\{"(.*)":\{'


def _extract(col: Column, pattern: str) -> Column:
    raw = F.regexp_extract(col, pattern, 1)
    return F.when(raw == F.lit(""), F.lit(None).cast("string")).otherwise(raw)


def order_id(event_json: Column | str) -> Column:
    """Order id named in the payload, NULL when absent or empty."""
    c = F.col(event_json) if isinstance(event_json, str) else event_json
    return _extract(c, ORDER_ID_PATTERN)


def sphere(event_json: Column | str) -> Column:
    """Venue category named in the payload, NULL when absent or empty."""
    c = F.col(event_json) if isinstance(event_json, str) else event_json
    return _extract(c, SPHERE_PATTERN)


def is_valid_id(id_col: Column | str, max_invalid_length: int = 10) -> Column:
    """True for a non-NULL id longer than ``max_invalid_length`` characters, false otherwise."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.length(c) > F.lit(max_invalid_length), F.lit(False))
