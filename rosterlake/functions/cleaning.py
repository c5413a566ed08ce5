"""Column expressions that clean exported roster text.

Every function takes and returns a ``Column`` built from native Spark SQL
expressions, so cleaning runs inside whole-stage codegen with no Python on
the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's ``str.strip()`` treats as white space: ASCII controls
# \t \n \v \f \r and \x1c-\x1f, space, NEL, no-break space, ogham space mark,
# the en/em space block U+2000-U+200A, line/paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
_WHITESPACE_CODEPOINTS = [
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]
WHITESPACE_CHARS = "".join(chr(cp) for cp in _WHITESPACE_CODEPOINTS)

# A plain signed decimal number: optional sign, digits with an optional
# fraction, or a bare fraction.
PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and no-break spaces included (no regex)."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def _text(c: Column | str, stripped: bool) -> Column:
    return _col(c) if stripped else strip_ws(c)


def clean_text(c: Column | str) -> Column:
    """Stripped text; blank becomes NULL. Case and Unicode form are kept."""
    return F.nullif(strip_ws(c), F.lit(""))


def parse_day_first_date(c: Column | str, stripped: bool = False) -> Column:
    """Parse day-first date text into a ``date``.

    Accepted forms after stripping: ``d/m/yyyy`` (one or two digit day and
    month) optionally followed by a time ``hh:mm`` or ``hh:mm:ss`` that is
    ignored; ``yyyy-mm-dd``; ``dd-mm-yy`` (``yy`` <= 50 is 20yy, else 19yy);
    ``dd.mm.yyyy``.  Anything else, or a date that does not exist, is NULL.
    Each form is recognised by its shape and brought into the slash form, so
    that one strict ``try_to_date`` reads them all.  ``stripped``, here and below,
    says that the text has no outer white space.
    """
    s = _text(c, stripped)
    slash = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?$"
    dashes = F.translate(s, "-", "/")
    yy = F.substring(s, 7, 2)
    century = F.when(yy <= "50", F.lit("20")).otherwise(F.lit("19"))
    day = (
        F.when(s.contains("/"), F.when(s.rlike(slash), F.substring_index(s, " ", 1)))
        .when(s.like("____-__-__"), F.concat(F.substring(s, 9, 2), F.substring(dashes, 5, 4), F.substring(s, 1, 4)))
        .when(s.rlike("^..-..-[0-9]{2}$"), F.concat(F.substring(dashes, 1, 6), century, yy))
        .when(s.like("__.__.____"), F.translate(s, ".", "/"))
    )
    return F.try_to_date(day, "d/M/yyyy")


def parse_salary_strict(c: Column | str, stripped: bool = False) -> Column:
    """The loader's strict salary rule: a dot is always a thousands mark.

    Strip, delete every dot, turn commas into dots, and read a plain signed
    decimal. Currency signs, letters, '-', 'N/A', two commas and blanks give NULL.
    """
    s = F.translate(_text(c, stripped), ",.", ".")
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))


def parse_money_lenient(c: Column | str) -> Column:
    """Lenient money text: ignores currency marks and spaces.

    Blank, NULL, '-', 'nan' and 'none' (any case) give NULL.  Otherwise '€',
    no-break spaces and dots are removed, the comma becomes a dot, everything
    but digits, dot and minus is dropped and the rest is read as a number.
    """
    s = strip_ws(c)
    missing = (s == "") | (s == "-") | F.lower(s).isin("nan", "none")
    kept = F.regexp_replace(
        F.translate(F.regexp_replace(s, r"[\x{20ac}\x{a0}.]", ""), ",", "."),
        "[^0-9.-]",
        "",
    )
    number = r"^-?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
    return F.when(~missing & kept.rlike(number), kept.try_cast("double"))


# Grade code used by exports for grade 0.1.
GRADE_SENTINEL = 99999.0
GRADE_SENTINEL_VALUE = 0.1


def parse_grade(c: Column | str, stripped: bool = False) -> Column:
    """Grade text to a number: commas become dots, 99999 stands for 0.1."""
    s = F.translate(_text(c, stripped), ",", ".")
    value = s.try_cast("double")
    return F.when(s.rlike(PLAIN_NUMBER), F.when(value == GRADE_SENTINEL, F.lit(GRADE_SENTINEL_VALUE)).otherwise(value))


def parse_whole_number(c: Column | str, stripped: bool = False) -> Column:
    """Text read as a whole number ('34' and '34.0' are 34); anything else NULL."""
    return F.regexp_extract(_text(c, stripped), r"^([+-]?[0-9]+)([.]0*)?$", 1).try_cast("int")


# Departure categories, in the order the rules are tried.
VOLUNTARY = "Voluntary"
NON_VOLUNTARY = "Non-voluntary / Other"
UNKNOWN = "Other / Unknown"


def classify_departure(c: Column | str) -> Column:
    """Free-text departure type to a voluntary category.

    NULL is 'Other / Unknown'; text containing 'involuntary' (any case) is
    'Non-voluntary / Other'; text containing 'voluntary' is 'Voluntary';
    anything else is 'Non-voluntary / Other'.  The rule matches substrings,
    so 'Non-voluntary' counts as voluntary.
    """
    low = F.lower(_col(c))
    return (
        F.when(_col(c).isNull(), F.lit(UNKNOWN))
        .when(low.contains("involuntary"), F.lit(NON_VOLUNTARY))
        .when(low.contains("voluntary"), F.lit(VOLUNTARY))
        .otherwise(F.lit(NON_VOLUNTARY))
    )


# Sort position of the special pay level 'S' among numbered levels.
SPECIAL_LEVEL = "S"
SPECIAL_LEVEL_ORDER = 14.5


def ref_level_num(c: Column | str) -> Column:
    """Numeric sort key of a pay level: 'S' is 14.5, a number is itself, else NULL."""
    s = F.upper(strip_ws(c))
    return F.when(s == SPECIAL_LEVEL, F.lit(SPECIAL_LEVEL_ORDER)).when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))


def normalize_header(c: Column | str) -> Column:
    """Header name to its lookup form: no byte-order mark, stripped, spaces as '_', lower case."""
    no_bom = F.regexp_replace(_col(c), "\ufeff", "")
    return F.lower(F.regexp_replace(strip_ws(no_bom), " ", "_"))


def risk_band(p: Column | str, low: float = 0.3, medium: float = 0.6) -> Column:
    """'Low risk' below ``low``, 'Medium risk' below ``medium``, else 'High risk'; NULL stays NULL."""
    p = _col(p)
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p < low, F.lit("Low risk"))
        .when(p < medium, F.lit("Medium risk"))
        .otherwise(F.lit("High risk"))
    )
