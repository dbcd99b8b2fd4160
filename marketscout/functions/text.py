"""Text normalisation of listing fields.

Spark's ``trim`` only removes spaces, so surrounding white space is stripped
with ``btrim`` over the full white-space set (tabs, newlines and Unicode
spaces), which is cheaper per row than a regular expression.  ``lpad``
truncates longer input, so padding is guarded by a length test.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() defines it: the Unicode White_Space
# characters plus the ASCII separators 0x1C-0x1F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Anything that is not a Unicode letter, digit or white space.
_NOT_ALNUM_OR_WS = r"(?U)[^\p{L}\p{N}\s\x1c-\x1f]"
# One or more decimal digits and nothing else.
DIGITS_ONLY = r"(?U)\A\d+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def pad_zip(c: Column | str, width: int = 5) -> Column:
    """Left-pad with '0' to ``width`` characters, never truncating.

    '' becomes '00000', '2134' becomes '02134', '336021234' is unchanged and
    null stays null.  Surrounding white space is kept.
    """
    c = _col(c)
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))


def zip_from_number(c: Column | str, width: int = 5) -> Column:
    """Postal code text from a numeric code whose leading zeros were lost."""
    return pad_zip(_col(c).cast("string"), width)


def normalize_state(c: Column | str) -> Column:
    """Upper-case, then strip surrounding white space."""
    return strip_ws(F.upper(_col(c)))


def normalize_city(c: Column | str) -> Column:
    """Upper-case, strip, then delete everything but letters, digits and white space.

    Deletion follows stripping, so 'Tampa .' gives 'TAMPA ' with a trailing
    space; accents and inner white space are kept.
    """
    return F.regexp_replace(strip_ws(F.upper(_col(c))), _NOT_ALNUM_OR_WS, "")


def split_categories(c: Column | str) -> Column:
    """Split comma-separated labels and strip each piece.

    Null counts as '', so it gives ['']; empty pieces and order are kept:
    'a,,b,' gives ['a', '', 'b', ''].
    """
    return F.transform(F.split(F.coalesce(_col(c), F.lit("")), ",", -1), strip_ws)


def category_slug(labels: Column | str) -> Column:
    """Folder-safe group name: labels joined by '_', lower-cased, ' & ' and ' ' to '_'."""
    joined = F.lower(F.array_join(_col(labels), "_"))
    return F.replace(F.replace(joined, F.lit(" & "), F.lit("_")), F.lit(" "), F.lit("_"))


def is_digits(c: Column | str) -> Column:
    """True when the text is one or more decimal digits and nothing else."""
    return _col(c).rlike(DIGITS_ONLY)
