"""Canonical city names.

Raw names arrive in many spellings.  The canonical name strips Unicode white
space (the White_Space property: U+00A0 counts, U+200B does not), lower-cases,
and applies the rules of ``presets.CANONICAL_RULES`` in order.  A name that
matches no rule keeps its stripped original spelling; a blank or missing name
becomes ``presets.UNKNOWN_NAME``.  Mapping a canonical name again gives itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from barometer import presets

# (?U) makes \s the Unicode White_Space class; one pass strips both ends.
_ENDS = r"(?U)^\s+|\s+$"


def strip_unicode(name: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(name, _ENDS, "")


def canonical_city(
    name: Column,
    rules: Sequence[tuple[str, str, str]] = presets.CANONICAL_RULES,
    unknown: str = presets.UNKNOWN_NAME,
) -> Column:
    """Canonical name of a raw city name, built as one CASE expression."""
    stripped = strip_unicode(name)
    folded = F.lower(stripped)
    expr = None
    for how, text, canonical in rules:
        if how == "equals":
            cond = folded == F.lit(text)
        elif how == "contains":
            cond = folded.contains(text)
        else:
            raise ValueError(f"unknown rule kind {how!r}")
        expr = F.when(cond, F.lit(canonical)) if expr is None else expr.when(cond, F.lit(canonical))
    fallback = F.when(F.coalesce(stripped, F.lit("")) == "", F.lit(unknown)).otherwise(stripped)
    return fallback if expr is None else expr.otherwise(fallback)
