"""The tokenizers split on separator runs; they must return exactly the maximal token runs that
their token patterns define, on any text. Generated strings mix every kind of separator with
accented, non-Latin and supplementary-plane letters, digits, apostrophes and hyphens."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from textlake.functions.patterns import TERM_TOKEN, WHITESPACE_TOKEN, WORD_TOKEN
from textlake.functions.text import tokenize_terms, tokenize_whitespace, tokenize_words

ALPHABET = list("aZé ü-'_9\t\n\r\x0b\x0c\x1c\x1f,.;:!?()[]{}<>/\\\"&*+=@#~|$%^`") + [
    " ", " ", "　", "\u0085", "ß", "ñ", "İ", "Σ", "ж", "日", "\U0001d518", "٣"]

TEXTS = st.lists(st.text(alphabet=st.sampled_from(ALPHABET), max_size=40), min_size=1,
                 max_size=60)


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_split_tokenizers_equal_token_patterns(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)] + [(len(texts), None), (len(texts) + 1, "")]
    df = spark.createDataFrame(rows, "i int, text string")
    got = df.select(
        "i",
        tokenize_whitespace(F.col("text")).alias("ws"),
        F.regexp_extract_all(F.col("text"), F.lit(WHITESPACE_TOKEN), 0).alias("ws_want"),
        tokenize_words(F.col("text")).alias("words"),
        F.regexp_extract_all(F.lower(F.col("text")), F.lit(WORD_TOKEN), 0).alias("words_want"),
        tokenize_terms(F.col("text")).alias("terms"),
        F.regexp_extract_all(F.lower(F.col("text")), F.lit(TERM_TOKEN), 0).alias("terms_want"),
    ).collect()
    for r in got:
        assert r["ws"] == r["ws_want"], r
        assert r["words"] == r["words_want"], r
        assert r["terms"] == r["terms_want"], r
