"""Text cleansing and number parsing as Spark column expressions.

Spark's ``trim`` strips only the space character and Java's ``$`` matches before
a final newline, so whitespace is matched with one explicit class (written in
the ``\\x{..}`` form that both Java and RE2 regexes understand) and patterns end
in ``\\z``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace, no-break space and the other Unicode space separators.
WS = r"[ \t\n\r\f\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"

# The same characters as a plain string, for Spark's character-set trim (much cheaper than a regex).
WS_CHARS = (" \t\n\r\f\x0b\x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
            + "\u2028\u2029\u202f\u205f\u3000\ufeff")

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_TEXT = rf"^{WS}*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?{WS}*\z"
INTEGER_TEXT = rf"^{WS}*[+-]?[0-9]+{WS}*\z"
DIGITS_ONLY = r"^[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing whitespace of any kind."""
    return F.trim(_col(c), F.lit(WS_CHARS))


def collapse_ws(c) -> Column:
    """Turn every whitespace run into one space and strip the ends."""
    return strip_ws(F.regexp_replace(_col(c), rf"{WS}+", " "))


def is_blank(c) -> Column:
    """NULL, empty or whitespace only."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == "")


def parse_double(c) -> Column:
    """Number held as text; anything but plain decimal or exponent text is NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), strip_ws(c).try_cast("double"))


def parse_long(c) -> Column:
    """Whole number held as text (``'3.0'`` is not one); otherwise NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), strip_ws(c).try_cast("bigint"))


def upper_code(c, default: str | None = None) -> Column:
    """Upper-cased, stripped code, with an optional default for NULL."""
    c = _col(c)
    if default is not None:
        c = F.coalesce(c, F.lit(default))
    return F.upper(strip_ws(c))
