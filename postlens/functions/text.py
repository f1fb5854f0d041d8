"""Text expressions: ``Column -> Column`` functions evaluated inside the JVM.

All of them are built from Spark SQL functions, so they stay in whole-stage
code generation or in JVM higher-order functions and never call Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# One left-to-right pass over the text; at each position try, in this order:
# a mention (``@`` and ASCII letters/digits), a URL (an ASCII letter or digit,
# any word characters, ``://`` and everything up to the next white space or
# separator) and finally any single character that is not an ASCII letter or
# digit.  Each match becomes one space.  Character classes are spelled out so
# that Java and RE2 engines agree with Unicode-aware ``\w``/``\S``.
_MENTION_OR_URL = (
    r"@[A-Za-z0-9]+"
    r"|[A-Za-z0-9][\p{L}\p{N}_]*://[^\t-\r\x1c-\x1f\x85\p{Z}]+"
)
CLEAN_PATTERN = _MENTION_OR_URL + r"|[^A-Za-z0-9]"

# The same pass from the other side: group 1 holds the words that it leaves.  A word that
# does not begin a URL has none starting further on, so it is taken whole.  Most words begin
# none: what follows a word decides, and no run is ever given back to be tried again.
_WORD_PATTERN = (
    r"([A-Za-z0-9]++)(?![\p{L}\p{N}_]*+://[^\t-\r\x1c-\x1f\x85\p{Z}])"
    r"|@[A-Za-z0-9]++"
    r"|[A-Za-z0-9][\p{L}\p{N}_]*+://[^\t-\r\x1c-\x1f\x85\p{Z}]++"
)

# Terms of a topic or a post for search: maximal runs of ASCII letters/digits.
TERM_PATTERN = "[A-Za-z0-9]+"

# Link and markup leftovers the term clouds drop, besides all-digit tokens.
NOISE_TERMS = ("https", "co", "amp")

# Default negators for polarity scoring.
NEGATORS = ("no", "not", "never")


def strip_newlines(text: Column) -> Column:
    """Delete every line feed, putting nothing in its place."""
    return F.replace(text, F.lit("\n"), F.lit(""))


def clean_text(text: Column) -> Column:
    """Blank mentions, URLs and all but ASCII letters/digits; collapse spaces.

    Null stays null; text with nothing left gives ''.  Case is kept.  The words are
    taken out (see ``CLEAN_PATTERN``), several times faster than blanking the rest.
    """
    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), F.lit(1))
    return F.array_join(F.array_remove(words, ""), " ")


def text_terms(text: Column) -> Column:
    """Search terms: maximal ASCII letter/digit runs, A-Z lower-cased.

    Only ASCII letters are lower-cased, so accented and other letters act as
    separators and can never turn into ASCII terms.
    """
    runs = F.regexp_extract_all(text, F.lit(TERM_PATTERN), F.lit(0))
    return F.transform(runs, lambda t: F.lower(t))


def topic_terms_py(topic: str | None) -> list[str]:
    """The same term rule as :func:`text_terms`, for a topic given in Python."""
    if topic is None:
        return []
    return [t.lower() for t in re.findall(TERM_PATTERN, topic)]


def tokenize(clean: Column) -> Column:
    """Lower-case tokens: maximal runs of non-white-space characters.

    Empty or blank text gives an empty array; null gives null.
    """
    parts = F.split(F.lower(clean), r"\s+")
    return F.filter(parts, lambda t: t != F.lit(""))


def parse_token_list(text: Column) -> Column:
    """Tokens back from a printed list such as ``['good', 'day']``.

    ``[]`` gives an empty array, never an array holding one empty string.
    """
    return F.regexp_extract_all(text, F.lit(r"'([^']*)'"), F.lit(1))


def format_token_list(tokens: Column) -> Column:
    """Print tokens as ``['a', 'b']``, the form a pandas CSV export writes."""
    quoted = F.transform(tokens, lambda t: F.concat(F.lit("'"), t, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def is_noise_term(term: Column) -> Column:
    return term.isin(*NOISE_TERMS) | term.rlike("^[0-9]+$")


def remove_terms(tokens: Column, removed: Column) -> Column:
    """Drop every occurrence of the tokens in ``removed``; keep order/repeats."""
    return F.filter(tokens, lambda t: ~F.array_contains(removed, t))


def remove_noise(tokens: Column) -> Column:
    """Drop ``https``, ``co``, ``amp`` and all-digit tokens; keep the rest."""
    return F.filter(tokens, lambda t: ~is_noise_term(t))


def utc_day(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
