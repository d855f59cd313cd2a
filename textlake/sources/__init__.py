"""Readers and writers with declared schemas."""

from textlake.sources.feeds import (
    ARTICLE_CSV_SCHEMA,
    FEED_SCHEMA,
    TABLE_SCHEMAS,
    SchemaMismatch,
    check_schema,
    read_articles_csv,
    read_feeds,
    read_parquet_table,
    read_table,
    table_path,
    write_articles_csv,
)

__all__ = [
    "ARTICLE_CSV_SCHEMA",
    "FEED_SCHEMA",
    "TABLE_SCHEMAS",
    "SchemaMismatch",
    "check_schema",
    "read_articles_csv",
    "read_feeds",
    "read_parquet_table",
    "read_table",
    "table_path",
    "write_articles_csv",
]
