"""Plain-text column functions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_field(text: Column, sep: str, index: int) -> Column:
    """Zero-based token of a delimited string; NULL when there are too few.

    ``sep`` is a literal one-character separator; no quote handling. The token
    is cut out with one anchored pattern instead of splitting the whole line,
    so long lines cost no array of all their fields.
    """
    s = re.escape(sep)
    pattern = f"^(?:[^{s}]*+{s}){{{index}}}([^{s}]*+)"
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))
