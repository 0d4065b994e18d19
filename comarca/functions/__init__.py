"""Column-to-Column functions; all are built-in Spark expressions."""

from comarca.functions.codes import code_stem, stem_code, stem_kind, strict_int, to_int, to_text
from comarca.functions.dates import in_year, parse_period, year_bounds
from comarca.functions.text import clean_label, leading_code, recode, remove_digits, strip_space

__all__ = [
    "clean_label", "code_stem", "in_year", "leading_code", "parse_period", "recode",
    "remove_digits", "stem_code", "stem_kind", "strict_int", "strip_space", "to_int", "to_text",
    "year_bounds",
]
