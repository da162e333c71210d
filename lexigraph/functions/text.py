"""Text column expressions: lower-casing, whitespace, tokens, message parts.

All patterns are Java regular expressions evaluated inside Spark.  ``(?U)``
turns on Unicode character classes so that ``\\s`` matches no-break, em and
other Unicode spaces the way Python's ``str.split`` does; Python also splits
on the separators U+001C to U+001F, which are therefore added explicitly.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of whitespace as Python's str.split() sees it.
WS = r"(?U)[\s\x1c-\x1f]+"
# Whitespace at either end of a string, as Python's str.strip() removes it.
OUTER_WS = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
# The 32 printable ASCII punctuation characters (Python's string.punctuation).
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# A character that is not a letter, digit, underscore or whitespace.
NON_WORD = r"(?U)[^\p{L}\p{N}_\s\x1c-\x1f]"
# A maximal run of letters and digits.
LETTERS_DIGITS = r"(?U)[\p{L}\p{N}]+"
# Lines of a forum message that quote another message or attribute a quote.
QUOTE_LINE = r"(writes in|writes:|wrote:|says:|said:|^In article|^Quoted from|^\||^>)"
# A line that, stripped of outer whitespace, is empty or only dashes.
RULE_LINE = r"(?U)^[\s\x1c-\x1f]*-*[\s\x1c-\x1f]*$"


def text_or_empty(col: Column) -> Column:
    return F.coalesce(col, F.lit(""))


def strip_ws(col: Column) -> Column:
    """Remove Unicode whitespace from both ends."""
    return F.regexp_replace(col, OUTER_WS, "")


def is_blank(col: Column) -> Column:
    """True for null or whitespace-only strings."""
    return col.isNull() | (strip_ws(col) == "")


def normalize(col: Column) -> Column:
    """Lower-case, collapse whitespace runs to one space, trim."""
    return F.trim(F.regexp_replace(F.lower(col), WS, " "))


def split_ws(col: Column) -> Column:
    """Whitespace-separated pieces, without empty strings."""
    return F.filter(F.split(col, WS), lambda p: p != "")


def word_count(col: Column) -> Column:
    return F.size(split_ws(text_or_empty(col)))


def _not_stop(piece: Column, stops: Sequence[str] | None) -> Column:
    if not stops:
        return F.lit(True)
    return ~piece.isin(list(stops))


def tokens(col: Column, stops: Sequence[str] | None = None) -> Column:
    """The graph tokenizer.

    Lower-case, split on whitespace runs, strip ASCII punctuation from both
    ends of each piece, and keep pieces of at least two code points that are
    not stop words.  Inner punctuation stays, so ``e-mail`` is one token.
    """
    pieces = F.split(F.lower(text_or_empty(col)), WS)
    stripped = F.transform(pieces, lambda p: F.btrim(p, F.lit(ASCII_PUNCTUATION)))
    return F.filter(stripped, lambda t: (F.length(t) >= 2) & _not_stop(t, stops))


def clean(col: Column, stops: Sequence[str] | None = None) -> Column:
    """Lower-case, blank out non-word characters, drop short and stop tokens."""
    spaced = F.regexp_replace(F.lower(text_or_empty(col)), NON_WORD, " ")
    kept = F.filter(split_ws(spaced),
                    lambda t: (F.length(t) >= 2) & _not_stop(t, stops))
    return F.array_join(kept, " ")


def letter_digit_tokens(col: Column, stops: Sequence[str] | None = None) -> Column:
    """Maximal letter/digit runs of the lower-cased text, stop words removed."""
    runs = F.regexp_extract_all(F.lower(text_or_empty(col)),
                                F.lit(LETTERS_DIGITS), 0)
    return F.filter(runs, lambda t: _not_stop(t, stops))


def strip_footer(col: Column) -> Column:
    """Cut at the last empty or all-dash line, unless that is the first line."""
    lines = F.split(strip_ws(col), "\n")
    flags = F.transform(F.reverse(lines), lambda l: l.rlike(RULE_LINE))
    from_end = F.array_position(flags, True)
    cut = F.size(lines) - from_end
    return F.when((from_end > 0) & (cut > 0),
                  F.array_join(F.slice(lines, 1, cut), "\n")).otherwise(col)


def strip_quotes(col: Column) -> Column:
    """Drop quoted and attribution lines."""
    lines = F.split(col, "\n")
    return F.array_join(F.filter(lines, lambda l: ~l.rlike(QUOTE_LINE)), "\n")


def strip_message(col: Column) -> Column:
    """Header, then footer, then quote removal of a forum message."""
    body = F.coalesce(F.get(F.split(text_or_empty(col), "\n\n", 2), 1), F.lit(""))
    return strip_quotes(strip_footer(body))


def split_column(df, column: str, names: Sequence[str], sep: str = "\t"):
    """Split ``column`` at ``sep`` into at most ``len(names)`` parts.

    The last part keeps the remainder, separators included; missing parts
    are null; the source column is dropped.  A frame without ``column`` is
    returned unchanged.
    """
    if column not in df.columns:
        return df
    parts = F.split(F.col(column), re.escape(sep), len(names))
    return df.select(*[c for c in df.columns if c != column],
                     *[F.get(parts, i).alias(n) for i, n in enumerate(names)])
