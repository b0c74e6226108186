"""UUID-shaped identifier checks.

Anchors are ``\\A`` and ``\\z``: in Java regex ``$`` also matches before a final newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 8-4-4-4-12 hex digits in either case, nothing around them.
UUID_ANY_CASE = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
# The same shape in lower case only.
UUID_LOWER = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def is_uuid(c: Column) -> Column:
    """True when ``c`` is UUID-shaped in either case; NULL input gives false."""
    return F.coalesce(c.rlike(UUID_ANY_CASE), F.lit(False))


def is_lower_uuid(c: Column) -> Column:
    """True when ``c`` is a lower-case UUID; NULL input gives false."""
    return F.coalesce(c.rlike(UUID_LOWER), F.lit(False))


def uuid_or_null(c: Column) -> Column:
    """``c`` lower-cased when it is UUID-shaped in either case, else NULL."""
    return F.when(is_uuid(c), F.lower(c))


def lower_uuid_or_null(c: Column) -> Column:
    """``c`` when it is already a lower-case UUID, else NULL."""
    return F.when(is_lower_uuid(c), c)
