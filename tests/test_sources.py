"""Article CSV files: a round trip through the writer and reader keeps every field, including
quotes, commas, line breaks and outer spaces; an empty field reads as null; a header that does
not match the schema fails; listed strings read as null only when asked."""

from __future__ import annotations

import os
import tempfile

import pytest

from textlake.plans.corpus_jobs import ingest_csv_articles
from textlake.sources.feeds import (
    ARTICLE_CSV_SCHEMA,
    FEED_CSV_SCHEMA,
    read_articles_csv,
    write_articles_csv,
)

# Made-up article rows for the test, with the awkward cases a feed export contains.
ROWS = [
    ("Plain title", "Body, with a comma.", "politics", "December 31, 2017 "),
    ('He said "no"', 'Quote "inside"\n\nand a second paragraph', "News", "Dec 31, 2017"),
    ("Spaces ", " ", " politics", "31-Dec-17"),
    (None, None, None, None),
    ("NA", "NA", "NA", "2017-12-31"),
    ("Accents: ü ö ñ ß", "Line one\r\nline two\ttab", "World", "https://example.org/a"),
]


def _folder():
    return os.path.join(tempfile.mkdtemp(prefix="textlake-csv-"), "articles")


def test_round_trip_keeps_fields(spark):
    path = _folder()
    write_articles_csv(spark.createDataFrame(ROWS, ARTICLE_CSV_SCHEMA).coalesce(1), path)
    got = sorted(read_articles_csv(spark, path).collect(), key=lambda r: str(tuple(r)))
    want = sorted(ROWS, key=lambda r: str(tuple(r)))
    assert [tuple(r) for r in got] == want


def test_na_values_only_when_asked(spark):
    path = _folder()
    write_articles_csv(spark.createDataFrame(ROWS[4:5], ARTICLE_CSV_SCHEMA), path)
    (kept,) = read_articles_csv(spark, path).collect()
    assert kept["title"] == "NA"
    (nulled,) = read_articles_csv(spark, path, na_values=("NA",)).collect()
    assert nulled["title"] is None and nulled["date"] == "2017-12-31"


def test_corpus_from_csv_files(spark):
    """Every field arrives as written; a row that is delivered twice counts once."""
    feeds = []
    for start, name in ((0, "real"), (100, "fake")):
        rows = [(start + i, *r) for i, r in enumerate(ROWS)] + [(start, *ROWS[0]), (start + 50, "T\\", "A - b\\ - \"c\n", ",", "")]
        feeds.append(_folder())
        write_articles_csv(spark.createDataFrame(rows, FEED_CSV_SCHEMA), feeds[-1])
    got = {r["doc_id"]: r for r in ingest_csv_articles(spark, *feeds).collect()}
    assert sorted(got) == [*range(6), 50, *range(100, 106), 150]
    for i, (title, text, subject, date) in enumerate(ROWS):
        for label, doc_id in ((1, i), (0, 100 + i)):
            r = got[doc_id]
            assert (r["label"], r["title"], r["text"], r["subject"], r["date"]) == (label, title, text, subject, date)
    assert (got[50]["source"], got[50]["text"], got[50]["title"]) == ("A", " b\\ - \"c\n", "T\\")
    assert (got[150]["source"], got[150]["text"]) == (None, "A - b\\ - \"c\n")


def test_header_mismatch_fails(spark):
    path = _folder()
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as f:
        f.write("text,title,subject,date\nbody,head,politics,2017-12-31\n")
    with pytest.raises(Exception):
        read_articles_csv(spark, path).collect()
