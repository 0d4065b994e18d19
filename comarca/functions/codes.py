"""Territory codes of the income feed.

A territory code is a municipality code (7 digits), a district (9) or census
section (12) code that starts with it, an aggregate starting with ``ES``, or
any of these followed by a version suffix ``_<yyyy>``. The *stem* is the text
before the first underscore; numeric stems are the join key to boundaries and
the code list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DIGITS = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_stem(c: Column | str, sep: str = "_") -> Column:
    """Text before the first ``sep``; the whole value when there is none."""
    return F.split_part(_col(c), F.lit(sep), F.lit(1))


def is_numeric_stem(stem: Column | str) -> Column:
    """True when the stem is made only of ASCII digits."""
    return _col(stem).rlike(_DIGITS)


def stem_code(stem: Column | str) -> Column:
    """Stem as a whole number, null unless it is all ASCII digits.

    The cast sits behind the digit test, so aggregate codes are never cast
    whatever order the optimizer evaluates predicates in.
    """
    s = _col(stem)
    return F.when(s.rlike(_DIGITS), s.try_cast("bigint"))


def stem_kind(stem: Column | str) -> Column:
    """``aggregate``, ``municipality``, ``district``, ``section`` or ``other``."""
    s = _col(stem)
    n = F.length(s)
    digits = s.rlike(_DIGITS)
    return (
        F.when(s.startswith("ES"), F.lit("aggregate"))
        .when(digits & (n == 7), F.lit("municipality"))
        .when(digits & (n == 9), F.lit("district"))
        .when(digits & (n == 12), F.lit("section"))
        .otherwise(F.lit("other"))
    )


def is_aggregate(c: Column | str) -> Column:
    """Aggregate (region or island) codes start with ``ES``."""
    return _col(c).startswith("ES")


def is_region(c: Column | str) -> Column:
    """Region codes: ``ES`` followed by digits only (islands add ``I<code>``)."""
    return _col(c).rlike(r"^ES[0-9]+\z")


def to_int(c: Column | str) -> Column:
    """Whole number; malformed text raises under ANSI mode, null stays null."""
    return _col(c).cast("bigint")


def to_text(c: Column | str) -> Column:
    """Text form; null stays null."""
    return _col(c).cast("string")


def strict_int(c: Column | str, source_type: T.DataType | None = None, target: str = "int") -> Column:
    """Whole number of a year or code cell; anything else fails the job.

    Text must be an optional sign and ASCII digits (outer spaces allowed);
    a fractional number must have no fraction. Null stays null. The check
    raises explicitly, so it does not depend on the session's ANSI setting.
    """
    col = _col(c)
    if isinstance(source_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return col.cast(target)
    if isinstance(source_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        whole = col == F.floor(col)
        value = col.cast(target)
        shown = col.cast("string")
    else:
        text = col.cast("string")
        whole = text.rlike(r"^\s*[+-]?[0-9]+\s*\z")
        value = F.trim(text).cast(target)
        shown = text
    bad = F.raise_error(F.concat(F.lit("not a whole number: "), shown)).cast(target)
    return F.when(col.isNull(), F.lit(None).cast(target)).when(whole, value).otherwise(bad)
