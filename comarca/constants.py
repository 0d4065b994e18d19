"""Values that the reports must reproduce exactly."""

import sys
import unicodedata

# The five income types of the income-composition feed, in ascending
# code-point order (the order the map facets and legends use).
INCOME_MEASURES = (
    "Otras prestaciones",
    "Otros ingresos",
    "Pensiones",
    "Prestaciones por desempleo",
    "Sueldos y salarios",
)

# Long education level labels and the short labels the education chart shows.
LEVEL_RECODE = {
    "Cursa estudios pero no hay información sobre los mismos": "Sin información",
    "Primera etapa de Educación Secundaria y similar": "Secundaria (primera etapa)",
    "Segunda etapa de Educación Secundaria, con orientación profesional "
    "(con y sin continuidad en la educación superior); Educación postsecundaria no superior":
        "Secundaria (segunda etapa con orient. prof.)",
    "Segunda etapa de educación secundaria, con orientación general":
        "Secundaria (segunda etapa con orient. gen.)",
}

# Level labels that the education shares leave out (after recoding).
EXCLUDED_LEVELS = ("Total", "No cursa estudios")

# Label used for subtotal rows of sex, nationality and level.
SUBTOTAL_LABEL = "Total"

# Default year of the income and education reports.
REPORT_YEAR = 2023

# Width shared by the bars of one x position in a grouped bar chart.
DODGE_WIDTH = 0.9

# Day zero of spreadsheet date serials (the 1900 system as spreadsheets count it).
SERIAL_EPOCH = "1899-12-30"

# Unicode white space as Python's str.strip() removes it: the White_Space
# property plus the four information separators U+001C to U+001F. Written as
# a regex character class that Java and RE2 both read.
WHITESPACE_CLASS = (
    r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# ColorBrewer "Spectral" diverging scheme with 7 classes, in its own order
# (red to blue). The map reverses it, so low shares are blue and high ones red.
SPECTRAL_7 = ("#d53e4f", "#fc8d59", "#fee08b", "#ffffbf", "#e6f598", "#99d594", "#3288bd")

# Fill of polygons without a value (50% grey).
MISSING_FILL = "#7f7f7f"


def _characters(test) -> str:
    return "".join(c for c in map(chr, range(sys.maxunicode + 1)) if test(c))


# The characters Python's str.strip() removes (str.isspace() is true); the
# same set as WHITESPACE_CLASS, as a plain string for trimming functions.
WHITESPACE_CHARS = _characters(str.isspace)

# Unicode decimal digits (general category Nd), as Python's regex \d matches them.
DECIMAL_DIGITS = _characters(lambda c: unicodedata.category(c) == "Nd")
