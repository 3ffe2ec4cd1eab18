"""Column expressions for the text rules shared by every operator.

Words, stripping and dedup keys follow Python's ``str.split`` / ``str.strip``
notion of whitespace, which differs from Java's ``\\s`` and from Spark's
``trim``.  Everything here is a built-in expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 code points Python's str.split() treats as whitespace (U+200B is not one).
WHITESPACE_CHARS = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a regex character class body (Java and RE2 syntax).
WHITESPACE_CLASS = (
    r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

WORD_PATTERN = "[^" + WHITESPACE_CLASS + "]+"

# Phrases that mark a teacher refusal; unanchored and case-insensitive.
REFUSAL_PATTERN = (
    r"i('m| am) (sorry|unable|not able)"
    r"|as an ai"
    r"|i can'?t (assist|help) with that"
    r"|i (won'?t|cannot) (generate|provide|create)"
)

# Java regex flags: case-insensitive with Unicode simple case folding.
REFUSAL_REGEX = "(?iu)" + REFUSAL_PATTERN


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Strip Python whitespace from both ends; null stays null."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def word_count(c: Column | str) -> Column:
    """Number of maximal non-whitespace runs, as bigint; null counts 0.

    Every whitespace character is first mapped to a plain space with
    ``translate`` (a character table, no regex), then the text is split on
    that single space, which takes Java's non-regex fast path.  This is
    several times faster than counting regex matches, with equal results.
    """
    spaced = F.translate(_col(c), WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))
    words = F.array_remove(F.split(spaced, " "), "")
    return F.coalesce(F.size(words).cast("bigint"), F.lit(0).cast("bigint"))


def dedup_key(c: Column | str) -> Column:
    """Exact-dedup key: stripped and lower-cased (full Unicode mapping)."""
    return F.lower(strip_ws(c))


def is_refusal(c: Column | str) -> Column:
    """True when the text contains a refusal phrase; null for null text."""
    # Simple case folding maps neither dotless nor dotted capital i to i, but the regex flags do.
    return F.translate(_col(c), "\u0131\u0130", "__").rlike(REFUSAL_REGEX)


def is_seed_text(stripped: Column | str) -> Column:
    """A stripped seed-file line is a seed unless it is empty or a comment."""
    s = _col(stripped)
    return (F.length(s) > 0) & ~s.startswith("#")
