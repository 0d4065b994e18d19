"""Label cleaning for the education extract and the code list."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from comarca.constants import DECIMAL_DIGITS, WHITESPACE_CHARS, WHITESPACE_CLASS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def remove_digits(c: Column | str) -> Column:
    """Remove every Unicode decimal digit, wherever it stands.

    A character translation, which is much cheaper per row than a regex.
    """
    return F.translate(_col(c), DECIMAL_DIGITS, "")


def strip_space(c: Column | str) -> Column:
    """Remove Unicode white space (no-break space included) at both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def clean_label(c: Column | str) -> Column:
    """Digits removed, then outer white space; inner spaces stay."""
    return strip_space(remove_digits(c))


def leading_code(c: Column | str) -> Column:
    """Leading run of ASCII digits, after any white space, as a whole number."""
    digits = F.regexp_extract(F.ltrim(_col(c), F.lit(WHITESPACE_CHARS)), "^[0-9]+", 0)
    return F.when(digits != "", digits.try_cast("bigint"))


def has_outer_space(c: Column | str) -> Column:
    """True when the text starts or ends with Unicode white space."""
    ws = WHITESPACE_CLASS
    return _col(c).rlike(f"^{ws}|{ws}$")


def recode(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace whole values found in ``mapping``; other values pass through.

    One lookup per value, so chained mappings (a to b, b to c) apply once.
    """
    col = _col(c)
    if not mapping:
        return col
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, col), col)
