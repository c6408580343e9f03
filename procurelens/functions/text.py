"""Text clean-up expressions for raw feed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip understands it: ASCII blanks and tabs, the
# information separators 0x1C-0x1F and the Unicode space characters.
WHITESPACE_CHARACTERS = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Letters separated by single spaces: here initcap already gives title case.
_PLAIN_WORDS = r"^\p{L}+( \p{L}+)*$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove surrounding white space, tabs included; null stays null."""
    return F.btrim(_as_col(c), F.lit(WHITESPACE_CHARACTERS))


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of each letter run and lower-case the rest.

    ``initcap`` only starts words after a space, so the text is cut after every
    non-letter, each piece is capitalised, and the pieces are joined again:
    ``in-transit`` becomes ``In-Transit``.
    """
    text = _as_col(c)
    pieces = F.split(text, r"(?<=\P{L})")
    general = F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")
    return F.when(text.rlike(_PLAIN_WORDS), F.initcap(text)).otherwise(general)
