"""Scalar ``Column -> Column`` text functions."""

from textlake.functions.text import (
    body_after_prefix,
    clean_text,
    is_blank,
    keep_letters,
    lowercase,
    pad_sequence,
    prepend_title,
    remove_stop_words,
    source_prefix,
    strip_html,
    tokenize_terms,
    tokenize_whitespace,
    tokenize_words,
)

__all__ = [
    "body_after_prefix",
    "clean_text",
    "is_blank",
    "keep_letters",
    "lowercase",
    "pad_sequence",
    "prepend_title",
    "remove_stop_words",
    "source_prefix",
    "strip_html",
    "tokenize_terms",
    "tokenize_whitespace",
    "tokenize_words",
]
