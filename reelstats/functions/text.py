"""Column expressions for cleaning free text."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, nullif, replace

# Every character with the Unicode property White_Space, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def clean_text(text: Column) -> Column:
    """Sanitize text for a delimited file: replace tabs and line breaks with spaces, then trim."""
    for character in "\t\n\r":
        text = replace(text, lit(character), lit(" "))
    return strip(text)


def default_if_empty(text: Column, default: str) -> Column:
    """Replace null or empty strings with ``default``."""
    return coalesce(nullif(text, lit("")), lit(default))
