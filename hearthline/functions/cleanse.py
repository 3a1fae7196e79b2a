"""Column functions that clean and validate the raw feed's text.

All of them are built-in Spark expressions (regular expressions, casts,
``try_*`` functions), so they run inside whole-stage code generation with no
Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space, Unicode spaces and tabs included.
_OUTER_SPACE = r"(?U)^\s+|\s+$"
# A run of white space of any kind.
_INNER_SPACE = r"(?U)\s+"
# A plain decimal number: optional sign, digits with an optional point, and
# an optional exponent. No grouping, underscores, NaN or infinity.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An exponent of six digits or more, after its sign and leading zeros.
_HUGE_EXPONENT = r"[eE]([+-]?)0*[1-9][0-9]{5,}$"
# Optionally signed digits.
_INTEGER = r"^[+-]?[0-9]+$"
# An ISO calendar date, yyyy-MM-dd.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# State codes and the full names that map to them; anything else gets the
# default code.
STATE_ALIASES = {
    "NY": ["NY", "NEW YORK"],
    "NJ": ["NJ", "NEW JERSEY"],
    "CT": ["CT", "CONNECTICUT"],
}
DEFAULT_STATE = "NY"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_all(c: Column | str) -> Column:
    """Remove outer white space of any kind (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def one_spelling(c: Column | str) -> Column:
    """Lower case, without outer white space and with one space for each inner run of it."""
    return F.lower(F.regexp_replace(strip_all(c), _INNER_SPACE, " "))


def normalize_state(c: Column | str, aliases: dict[str, list[str]] | None = None,
                    default: str = DEFAULT_STATE) -> Column:
    """Map free-text state input to a code; blank, NULL or unknown give ``default``."""
    key = F.upper(strip_all(c))
    out = None
    for code, names in (aliases or STATE_ALIASES).items():
        cond = key.isin(*names)
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out.otherwise(F.lit(default))


def price_text(c: Column | str) -> Column:
    """Price text with every ``$`` and ``,`` deleted and outer white space removed."""
    return strip_all(F.translate(_col(c), "$,", ""))


def is_number_text(c: Column) -> Column:
    return F.coalesce(c.rlike(_NUMBER), F.lit(False))


def _decimal(text: Column, type_name: str) -> Column:
    """Number text as a decimal; NULL when it does not fit.

    Casting an exponent of many digits can exhaust memory. Any of six or more
    becomes 99999, which also gives 0 or NULL for text of a sane length. This
    is one expression of few operations on purpose: validation evaluates it
    for many columns, and the JVM doesn't compile a generated method that
    grows too long.
    """
    return F.regexp_replace(text, _HUGE_EXPONENT, "e$199999").try_cast(type_name)


def clean_price(c: Column | str) -> Column:
    """Exact amount of a formatted price, rounded half away from zero to cents.

    Blank, NULL or junk text gives 0; negative numbers are kept. The result is
    ``decimal(38,2)`` and is not narrowed, so an amount too large for the
    warehouse survives for validation to reject; a number beyond even
    ``decimal(38,2)`` gives NULL, which validation also rejects.
    """
    text = price_text(c)
    return (F.when(is_number_text(text), _decimal(text, "decimal(38,2)"))
            .otherwise(F.lit(0).cast("decimal(38,2)")))


def fits_decimal(value: Column, precision: int, scale: int) -> Column:
    """Whether a decimal value fits ``decimal(precision, scale)`` after rounding."""
    return value.isNotNull() & value.try_cast(f"decimal({precision},{scale})").isNotNull()


def integer_text_ok(c: Column | str, type_name: str) -> Column:
    """Optionally signed digits, outer white space allowed, that fit ``type_name``."""
    text = strip_all(c)
    return (F.coalesce(text.rlike(_INTEGER), F.lit(False))
            & text.try_cast(type_name).isNotNull())


def parse_integer(c: Column | str, type_name: str) -> Column:
    return strip_all(c).try_cast(type_name)


def decimal_text_ok(c: Column | str, precision: int, scale: int) -> Column:
    """A finite number that fits ``decimal(precision, scale)`` after rounding."""
    text = strip_all(c)
    return is_number_text(text) & _decimal(text, f"decimal({precision},{scale})").isNotNull()


def parse_decimal(c: Column | str, precision: int, scale: int) -> Column:
    text = strip_all(c)
    return F.when(is_number_text(text), _decimal(text, f"decimal({precision},{scale})"))


def iso_date_ok(c: Column | str) -> Column:
    c = _col(c)
    return (F.coalesce(c.rlike(_ISO_DATE), F.lit(False))
            & F.try_to_date(c, "yyyy-MM-dd").isNotNull())


def parse_iso_date(c: Column | str) -> Column:
    c = _col(c)
    return F.when(F.coalesce(c.rlike(_ISO_DATE), F.lit(False)), F.try_to_date(c, "yyyy-MM-dd"))


def text_fits(c: Column | str, limit: int) -> Column:
    """NULL never breaks a length rule."""
    return F.coalesce(F.length(_col(c)) <= limit, F.lit(True))


def is_blank(c: Column | str) -> Column:
    """'' or only white space; NULL is not blank."""
    return strip_all(c) == F.lit("")


def split_name(c: Column | str, part: int) -> Column:
    """Token ``part`` (1-based) of a name split at every single space; '' when missing."""
    return F.split_part(F.coalesce(_col(c), F.lit("")), F.lit(" "), F.lit(part))


def digits_only(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), r"[^0-9]", "")
