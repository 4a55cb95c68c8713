"""Text clean-up."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# White space removed at both ends of text: tab, line feed, vertical tab, form feed, carriage
# return, next line (U+0085), and every Unicode separator: space, no-break space (U+00A0),
# ogham space mark (U+1680), en quad to hair space (U+2000-U+200A), line separator (U+2028),
# paragraph separator (U+2029), narrow no-break space (U+202F), medium mathematical space
# (U+205F) and ideographic space (U+3000).
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r\x85\x20\xa0\u1680"
                    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                    "\u2028\u2029\u202f\u205f\u3000")


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (the characters above); NULL stays NULL.

    Spark's one-argument ``trim`` only removes spaces, so tabs and newlines would survive it.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(WHITESPACE_CHARS))
