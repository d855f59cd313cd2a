"""Column-level text functions. Every function returns a built-in Spark expression, so the work
stays inside whole-stage code generation and never round-trips through Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from textlake.functions.patterns import (
    CLEAN_OUTSIDE_ALPHABET,
    HTML_ENTITIES,
    HTML_MARKUP,
    TERM_MIN_CHARS,
    TERM_SEPARATOR,
    WHITESPACE_SEPARATOR,
    WORD_SEPARATOR,
)

PREFIX_SEPARATOR = " -"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(c: Column | str) -> Column:
    """Unicode lower case."""
    return F.lower(_col(c))


def keep_letters(c: Column | str) -> Column:
    """Each character outside the cleaning alphabet becomes one space; nothing is collapsed."""
    return F.regexp_replace(_col(c), CLEAN_OUTSIDE_ALPHABET, " ")


def strip_html(c: Column | str) -> Column:
    """Delete scripts, styles, comments and tags, then decode the common entities.

    ``&amp;`` is decoded last, so ``&amp;lt;`` becomes ``&lt;`` and not ``<``. White space is left
    as it is. A ``>`` inside an attribute value ends the tag early; this is a pattern, not a parser.
    """
    out = F.regexp_replace(_col(c), HTML_MARKUP, "")
    for entity, char in HTML_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def clean_text(c: Column | str, html_first: bool = False) -> Column:
    """Lower-case, then blank out characters outside the alphabet.

    By default markup is removed after the letters are filtered, when ``<``, ``>`` and ``&`` are
    already spaces, so tag names survive as words. ``html_first=True`` strips markup first.
    """
    col = _col(c)
    if html_first:
        return keep_letters(lowercase(strip_html(col)))
    return keep_letters(lowercase(col))


def _runs_between(col: Column, separator: str, min_chars: int = 1) -> Column:
    """The pieces of ``col`` between runs of ``separator``, keeping pieces of ``min_chars`` or
    more characters: the maximal runs of the other characters. Null stays null."""
    pieces = F.split(col, separator)
    if min_chars <= 1:
        return F.filter(pieces, lambda t: t != F.lit(""))
    return F.filter(pieces, lambda t: F.length(t) >= F.lit(min_chars))


def tokenize_whitespace(c: Column | str) -> Column:
    """Split on runs of Unicode white space; null stays null and blank text gives []."""
    return _runs_between(_col(c), WHITESPACE_SEPARATOR)


def tokenize_words(c: Column | str, lower: bool = True) -> Column:
    """Word tokens: runs of characters other than tab, newline and ASCII punctuation except '."""
    col = lowercase(c) if lower else _col(c)
    return _runs_between(col, WORD_SEPARATOR)


def tokenize_terms(c: Column | str) -> Column:
    """TF-IDF terms: lower-cased runs of two or more Unicode letters, digits or underscores."""
    return _runs_between(lowercase(c), TERM_SEPARATOR, TERM_MIN_CHARS)


def remove_stop_words(tokens: Column | str, words: Iterable[str]) -> Column:
    """Drop every occurrence of a listed word, keeping the order and repeats of the others."""
    listed = sorted({w for w in words})
    if not listed:
        return _col(tokens)
    stop = F.array(*[F.lit(w) for w in listed])
    return F.filter(_col(tokens), lambda t: ~F.array_contains(stop, t))


def source_prefix(c: Column | str, sep: str = PREFIX_SEPARATOR) -> Column:
    """The text before the first separator; the whole text when there is none; null for null."""
    col = _col(c)
    return F.substring_index(col, sep, 1)


def body_after_prefix(c: Column | str, sep: str = PREFIX_SEPARATOR) -> Column:
    """The text after the first separator, leading space kept; the whole text when there is none."""
    col = _col(c)
    pos = F.instr(col, sep)
    return F.when(pos > 0, F.substring(col, pos + len(sep), 1 << 30)).otherwise(col)


def prepend_title(title: Column | str, text: Column | str, sep: str = "") -> Column:
    """Title directly followed by text; null when either is null (``concat``, not ``concat_ws``)."""
    parts = [_col(title)] + ([F.lit(sep)] if sep else []) + [_col(text)]
    return F.concat(*parts)


def is_blank(c: Column | str) -> Column:
    """True for empty text or text made only of Unicode white space; null for null."""
    return F.size(tokenize_whitespace(c)) <= 0


def pad_sequence(ids: Column | str, max_len: int | Column) -> Column:
    """Left-pad with 0 and keep the last ``max_len`` ids (padding and truncation at the front)."""
    length = max_len if isinstance(max_len, Column) else F.lit(int(max_len))
    col = _col(ids)
    padded = F.concat(F.array_repeat(F.lit(0), length), col)
    return F.slice(padded, -length, length)
