"""Jobs over the labelled article corpus and the raw feeds: ingest, profile, counts, splits,
duplicates, tokenizers and the keyed merge of late rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlake.functions.text import (
    clean_text,
    is_blank,
    remove_stop_words as drop_listed,
    source_prefix,
    strip_html as strip_markup,
    tokenize_terms,
    tokenize_whitespace,
    tokenize_words as word_tokens,
)
from textlake.operators.corpus import (
    CORPUS_COLUMNS,
    build_corpus,
    label_feeds,
    with_prediction_slot,
)
from textlake.operators.duplicates import copy_groups, upsert_by_key
from textlake.operators.profile import (
    category_counts,
    label_balance as balance,
    preview,
    profile_columns as profile,
    redeliveries,
)
from textlake.operators.splits import sample_exact, tail_split as tail, three_way_split as three_way
from textlake.plans.pipeline import (
    CORPUS_SQL,
    TERM_TOKEN_RE2,
    WHITESPACE_TOKEN_RE2,
    WORD_TOKEN_RE2,
    CLEAN_OUTSIDE_RE2,
    HOLDOUT_SEED,
    TRAIN_SHARE,
    corpus,
    corpus_keys,
    split_corpus,
)
from textlake.session import work_path
from textlake.sources.feeds import FEED_CSV_SCHEMA, read_articles_csv, read_feeds, read_table

MERGE_CUTOFF = dt.datetime(2017, 1, 1, 0, 0, 0)


def ingest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both feeds with declared schemas (failing on a mismatch), label them, split the
    publisher prefix off wire texts and write one corpus row per article, sorted by doc_id
    within files. Returns the written table."""
    path = work_path(spark, "corpus")
    corpus(spark, data_dir).sortWithinPartitions("doc_id").write.mode("error").parquet(path)
    return spark.read.parquet(path).select(*CORPUS_COLUMNS)


def ingest_csv_articles(spark: SparkSession, real_path: str, fake_path: str) -> DataFrame:
    """Build the corpus from comma-separated exports of both feeds and write it, one row per
    article; returns the written table.

    The files have a header and the columns ``article_id, title, text, subject, date``; any other
    header stops the job. Texts arrive as they were written, with line breaks, quotes and outer white
    space; an empty field is null. A file with line breaks inside fields is read by one task, so
    export large feeds as many files.
    """
    real, fake = (read_articles_csv(spark, path, FEED_CSV_SCHEMA) for path in (real_path, fake_path))
    path = work_path(spark, "csv_corpus")
    build_corpus(real, fake).sortWithinPartitions("doc_id").write.mode("error").parquet(path)
    return spark.read.parquet(path).select(*CORPUS_COLUMNS)


def preview_articles(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` corpus articles by doc_id, for a quick look."""
    return preview(corpus(spark, data_dir),
                   ["doc_id", "label", "title", "text", "subject", "date"], n)


def prediction_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus rows with an empty boolean ``predicted`` column after the label."""
    return with_prediction_slot(corpus(spark, data_dir).select("doc_id", "label", "text"))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: articles, and the non-null count of each corpus column."""
    return balance(corpus(spark, data_dir), ["title", "text", "subject", "date", "source"])


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, type and non-null count of every column of each feed as stored."""
    real, fake = read_feeds(spark, data_dir)
    return profile(real, "real_news").unionByName(profile(fake, "fake_news"))


def _feeds_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    real, fake = read_feeds(spark, data_dir)
    return (real.withColumn("feed", F.lit("real"))
            .unionByName(fake.withColumn("feed", F.lit("fake"))))


def subject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows per feed and exact subject value (the table behind the category plot)."""
    rows = _feeds_tagged(spark, data_dir).select("feed", "subject")
    return category_counts(rows, "subject", by=["feed"])


def _normalised(c: str):
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", ""))


def subject_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per class and normalised subject (trimmed, lower-cased; null kept)."""
    real, fake = read_feeds(spark, data_dir)
    rows = label_feeds(real.select("article_id", "subject"), fake.select("article_id", "subject"))
    docs = rows.distinct()
    return (docs.groupBy("label", _normalised("subject").alias("subject"))
            .agg(F.count(F.lit(1)).alias("n_docs")))


def publisher_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wire articles per publisher dateline, the exact text before the first " -"."""
    real, _ = read_feeds(spark, data_dir)
    docs = real.select("article_id", "text").distinct()
    with_sep = docs.where(F.instr(F.col("text"), " -") > 0)
    return (with_sep.groupBy(source_prefix(F.col("text")).alias("source"))
            .agg(F.count(F.lit(1)).alias("n_docs")))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows stored more than once, with the number of stored copies."""
    real, fake = read_feeds(spark, data_dir)
    return (redeliveries(real.select("article_id")).select(F.lit("real").alias("feed"), "*")
            .unionByName(redeliveries(fake.select("article_id"))
                         .select(F.lit("fake").alias("feed"), "*")))


def blank_text_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles whose text cannot be chunked: null (``null``) or empty/white space (``blank``).
    The rows are written to their own table, which is returned."""
    docs = corpus(spark, data_dir).select("doc_id", "label", "text")
    reason = F.when(F.col("text").isNull(), F.lit("null")).when(is_blank("text"), F.lit("blank"))
    bad = docs.select("doc_id", "label", reason.alias("reason")).where(F.col("reason").isNotNull())
    path = work_path(spark, "quarantine")
    bad.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def exact_copy_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of distinct articles with the same body text, within or across the feeds."""
    docs = corpus(spark, data_dir).select("doc_id", "label", "text")
    return copy_groups(docs.where(~is_blank("text")))


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens of each article, broken on white space and ASCII punctuation
    other than the apostrophe."""
    return corpus(spark, data_dir).select("doc_id", word_tokens(F.col("text")).alias("tokens"))


STOP_LIST_LITERAL_LIMIT = 50_000


def stop_list(spark: SparkSession, data_dir: str, list_name: str = "core") -> DataFrame:
    """Trimmed, lower-cased distinct words of one stop list."""
    words = read_table(spark, data_dir, "stop_words")
    return (words.where(F.col("list_name") == list_name)
            .select(_normalised("word").alias("word")).distinct())


def remove_stop_words(spark: SparkSession, data_dir: str, list_name: str = "core") -> DataFrame:
    """TF-IDF tokens of each article without the listed stop words, order and repeats kept.

    A stop list of bounded size is applied as an array literal inside a higher-order function;
    a larger list takes the exact join route (explode, anti join, regroup by article).
    """
    docs = corpus(spark, data_dir).select("doc_id", tokenize_terms(F.col("text")).alias("tokens"))
    words = stop_list(spark, data_dir, list_name)
    small = words.limit(STOP_LIST_LITERAL_LIMIT + 1).collect()
    if len(small) <= STOP_LIST_LITERAL_LIMIT:
        return docs.select("doc_id", drop_listed("tokens", [r["word"] for r in small])
                           .alias("tokens"))
    exploded = docs.select("doc_id", F.col("tokens").isNull().alias("_null"),
                           F.posexplode_outer("tokens").alias("pos", "word"))
    kept = exploded.join(words.withColumn("_stop", F.lit(True)), "word", "left")
    return (kept.groupBy("doc_id")
            .agg(F.array_sort(F.collect_list(F.when(F.col("_stop").isNull() & F.col("word")
                                                    .isNotNull(), F.struct("pos", "word"))))
                 .alias("_t"),
                 F.max("_null").alias("_null"))
            .select("doc_id", F.when(~F.col("_null"), F.transform("_t", lambda x: x["word"]))
                    .alias("tokens")))


def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable text of article bodies that contain markup or entities ('<' or '&')."""
    real, fake = read_feeds(spark, data_dir)
    docs = (real.select("article_id", "text").unionByName(fake.select("article_id", "text"))
            .distinct())
    marked = docs.where((F.instr("text", "<") > 0) | (F.instr("text", "&") > 0))
    return marked.select(F.col("article_id").alias("doc_id"), strip_markup("text").alias("text"))


def tail_split(spark: SparkSession, data_dir: str, frac: float = 0.3) -> DataFrame:
    """The last 30% of articles in doc_id order validate, the rest train (unstratified)."""
    keys = corpus_keys(spark, data_dir)
    return tail(keys, frac, "doc_id", keys=keys.select("doc_id")).select("doc_id", "label", "split")


def three_way_split(spark: SparkSession, data_dir: str, test_size: float = 0.2,
                    val_size: float = 0.3, seed: int = 42) -> DataFrame:
    """Disjoint stratified train, validation and test sets of articles, seeded."""
    keys = corpus_keys(spark, data_dir)
    return three_way(keys, test_size, val_size, seed, keys=keys).select("doc_id", "label", "split")


def subject_only_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of predicting an article's class from its normalised subject alone.

    Each normalised subject (null is a value of its own) predicts the class held by more of its
    training articles, ties to 1; a subject without training articles predicts the training
    majority class, ties to 1. The split is the 80/20 article split of the chunk jobs. Returns
    per split the articles, those whose subject has no training article, and the accuracy.

    Articles are first counted per split, subject and class (a hash aggregate with map-side
    combining, so a subject holding a large share of the rows is reduced on every task); only
    that small table meets the per-subject majorities.
    """
    real, fake = read_feeds(spark, data_dir)
    rows = label_feeds(real.select("article_id", "subject"), fake.select("article_id", "subject"))
    docs = rows.distinct().select(F.col("article_id").alias("doc_id"), "label",
                                  _normalised("subject").alias("subject"))
    split = sample_exact(docs, TRAIN_SHARE, HOLDOUT_SEED, ["doc_id"],
                         keys=corpus_keys(spark, data_dir).select("doc_id"))
    counts = split.groupBy("split", "subject", "label").agg(F.count(F.lit(1)).alias("n"))
    train = counts.where(F.col("split") == "train")
    ones = F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0))
    zeros = F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0))
    majority = train.groupBy("subject").agg(
        F.when(ones >= zeros, 1).otherwise(0).alias("_guess"))
    fallback = train.agg(F.when(ones >= zeros, 1).otherwise(0)).first()[0]
    judged = (counts.join(majority, counts["subject"].eqNullSafe(majority["subject"]), "left")
              .drop(majority["subject"]))
    guess = F.coalesce(F.col("_guess"), F.lit(int(fallback)))
    return judged.groupBy("split").agg(
        F.sum("n").cast("long").alias("n_articles"),
        F.sum(F.when(F.col("_guess").isNull(), F.col("n")).otherwise(0)).cast("long")
        .alias("n_unseen"),
        (F.sum(F.when(guess == F.col("label"), F.col("n")).otherwise(0)) / F.sum("n"))
        .alias("accuracy"))


def merge_new_articles(spark: SparkSession, data_dir: str,
                       cutoff: dt.datetime = MERGE_CUTOFF) -> DataFrame:
    """Build the corpus table from feed rows before ``cutoff``, then upsert the later rows by
    doc_id (latest ``ingested_at`` wins) into a new version, twice to show the merge is
    idempotent. Returns the merged table."""
    real, fake = read_feeds(spark, data_dir)
    before = F.col("ingested_at") < F.lit(cutoff)
    initial = build_corpus(real.where(before), fake.where(before), keep_ingested_at=True)
    base_path = work_path(spark, "corpus_v1")
    initial.write.mode("error").parquet(base_path)
    later = build_corpus(real.where(~before), fake.where(~before), keep_ingested_at=True)
    merged_path = work_path(spark, "corpus_v2")
    upsert_by_key(spark.read.parquet(base_path), later, "doc_id", "ingested_at") \
        .write.mode("error").parquet(merged_path)
    again_path = work_path(spark, "corpus_v3")
    upsert_by_key(spark.read.parquet(merged_path), later, "doc_id", "ingested_at") \
        .write.mode("error").parquet(again_path)
    return spark.read.parquet(again_path).select(*CORPUS_COLUMNS)


def approx_token_quantiles(spark: SparkSession, data_dir: str,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of cleaned article length in tokens, per
    class, from a bounded-memory quantile sketch (rank error at most 1/accuracy)."""
    docs = corpus(spark, data_dir).select("label", "text")
    n = F.greatest(F.size(tokenize_whitespace(clean_text(F.col("text")))), F.lit(0))
    q = F.percentile_approx(n, [0.5, 0.9, 0.99], accuracy)
    return (docs.groupBy("label").agg(q.alias("_q"))
            .select("label", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"),
                    F.col("_q")[2].cast("int").alias("p99")))


def article_length_quantiles_by_split(spark: SparkSession, data_dir: str,
                                      accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of cleaned article length in tokens, per side
    of the 80/20 article split and class, to compare the tails of the two sides. Null or blank
    text has length 0 and counts. The rank error is at most 1/accuracy of a group."""
    docs = split_corpus(spark, data_dir).select("split", "label", "text")
    n = F.coalesce(F.size(tokenize_whitespace(clean_text(F.coalesce("text", F.lit(""))))), F.lit(0))
    q = F.percentile_approx(n, [0.5, 0.9, 0.99], accuracy)
    return (docs.groupBy("split", "label").agg(q.alias("_q"))
            .select("split", "label", *[F.col("_q")[i].cast("int").alias(name)
                                        for i, name in enumerate(("p50", "p90", "p99"))]))


def clean_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text of every whole article. Markup is removed and entities are decoded before the
    letters are filtered, so tag names, scripts and links do not stay behind as words. Null and
    empty texts stay as they are."""
    return corpus(spark, data_dir).select("doc_id", "label",
                                          clean_text("text", html_first=True).alias("text"))


# Reference SQL (DuckDB dialect) for the jobs above.
_WS = WHITESPACE_TOKEN_RE2
_TRIM = r"^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$"

INGEST_ARTICLES_SQL = "WITH " + CORPUS_SQL + """
SELECT doc_id, label, source, text, title, subject, date FROM corpus"""

PREVIEW_ARTICLES_SQL = "WITH " + CORPUS_SQL + """
SELECT doc_id, label, title, text, subject, date FROM corpus ORDER BY doc_id LIMIT 5"""

PREDICTION_SLOT_SQL = "WITH " + CORPUS_SQL + """
SELECT doc_id, label, text, CAST(NULL AS BOOLEAN) AS predicted FROM corpus"""

LABEL_BALANCE_SQL = "WITH " + CORPUS_SQL + """
SELECT label, count(*) AS rows, count(title) AS title, count(text) AS text,
       count(subject) AS subject, count(date) AS date, count(source) AS source
FROM corpus GROUP BY label"""

PROFILE_COLUMNS_SQL = """
WITH r AS (SELECT count(*) AS n, count(article_id) AS a, count(title) AS t, count(text) AS x,
                  count(subject) AS s, count(date) AS d, count(ingested_at) AS i FROM real_news),
     f AS (SELECT count(*) AS n, count(article_id) AS a, count(title) AS t, count(text) AS x,
                  count(subject) AS s, count(date) AS d, count(ingested_at) AS i FROM fake_news),
     both_feeds AS (SELECT 'real_news' AS tbl, * FROM r UNION ALL SELECT 'fake_news', * FROM f)
SELECT tbl AS "table", c.col AS "column", c.typ AS "type", CAST(c.non_null AS BIGINT) AS non_null,
       CAST(n AS BIGINT) AS rows
FROM both_feeds, LATERAL (VALUES ('article_id', 'bigint', a), ('title', 'string', t),
  ('text', 'string', x), ('subject', 'string', s), ('date', 'string', d),
  ('ingested_at', 'timestamp', i)) AS c(col, typ, non_null)"""

SUBJECT_COUNTS_SQL = """
SELECT feed, subject, count(*) AS n FROM (
  SELECT 'real' AS feed, subject FROM real_news UNION ALL SELECT 'fake', subject FROM fake_news)
WHERE subject IS NOT NULL GROUP BY feed, subject"""

SUBJECT_LABEL_COUNTS_SQL = f"""
SELECT label, lower(regexp_replace(subject, '{_TRIM}', '', 'g')) AS subject, count(*) AS n_docs
FROM (SELECT DISTINCT article_id, 1 AS label, subject FROM real_news
      UNION ALL SELECT DISTINCT article_id, 0 AS label, subject FROM fake_news)
GROUP BY ALL"""

PUBLISHER_COUNTS_SQL = """
SELECT substr(text, 1, strpos(text, ' -') - 1) AS source, count(*) AS n_docs
FROM (SELECT DISTINCT article_id, text FROM real_news)
WHERE strpos(text, ' -') > 0 GROUP BY 1"""

REDELIVERY_REPORT_SQL = """
SELECT 'real' AS feed, article_id, count(*) AS copies FROM real_news GROUP BY article_id
HAVING count(*) > 1
UNION ALL
SELECT 'fake', article_id, count(*) FROM fake_news GROUP BY article_id HAVING count(*) > 1"""

BLANK_TEXT_QUARANTINE_SQL = "WITH " + CORPUS_SQL + f"""
SELECT doc_id, label, CASE WHEN text IS NULL THEN 'null' ELSE 'blank' END AS reason
FROM corpus WHERE text IS NULL OR len(regexp_extract_all(text, '{_WS}')) = 0"""

EXACT_COPY_ARTICLES_SQL = "WITH " + CORPUS_SQL + f"""
SELECT min(doc_id) AS first_doc_id, count(*) AS n_docs,
       count(*) FILTER (WHERE label = 1) AS n_real, count(*) FILTER (WHERE label = 0) AS n_fake
FROM corpus WHERE text IS NOT NULL AND len(regexp_extract_all(text, '{_WS}')) > 0
GROUP BY text HAVING count(*) >= 2"""

TOKENIZE_WORDS_SQL = "WITH " + CORPUS_SQL + f"""
SELECT doc_id, regexp_extract_all(lower(text), '{WORD_TOKEN_RE2}') AS tokens FROM corpus"""

REMOVE_STOP_WORDS_SQL = "WITH " + CORPUS_SQL + f""",
stop AS (SELECT DISTINCT lower(regexp_replace(word, '{_TRIM}', '', 'g')) AS word
         FROM stop_words WHERE list_name = 'core')
SELECT doc_id, CASE WHEN text IS NULL THEN NULL ELSE
  list_filter(regexp_extract_all(lower(text), '{TERM_TOKEN_RE2}'),
              lambda t: NOT list_contains(s.words, t)) END AS tokens
FROM corpus, (SELECT list(word) AS words FROM stop) s"""

STRIP_HTML_SQL = """
SELECT article_id AS doc_id,
  replace(replace(replace(replace(replace(replace(replace(replace(
    regexp_replace(text, '(?is)<script\\b.*?</script>|<style\\b.*?</style>|<!--.*?-->|<[a-z/!][^>]*>',
                   '', 'g'),
    '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', chr(160)),
    '&copy;', '©'), '&middot;', '·'), '&amp;', '&') AS text
FROM (SELECT DISTINCT article_id, text FROM real_news
      UNION SELECT DISTINCT article_id, text FROM fake_news)
WHERE strpos(text, '<') > 0 OR strpos(text, '&') > 0"""

CLEAN_ARTICLES_SQL = "WITH " + CORPUS_SQL + f"""
SELECT doc_id, label, regexp_replace(lower(
  replace(replace(replace(replace(replace(replace(replace(replace(
    regexp_replace(text, '(?is)<script\\b.*?</script>|<style\\b.*?</style>|<!--.*?-->|<[a-z/!][^>]*>',
                   '', 'g'),
    '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', chr(160)),
    '&copy;', '©'), '&middot;', '·'), '&amp;', '&')), '{CLEAN_OUTSIDE_RE2}', ' ', 'g') AS text
FROM corpus"""

TAIL_SPLIT_SQL = """
SELECT doc_id, label, CASE WHEN row_number() OVER (ORDER BY doc_id) <= floor(0.7 * count(*) OVER ())
                           THEN 'train' ELSE 'validation' END AS split
FROM (SELECT DISTINCT article_id AS doc_id, 1 AS label FROM real_news
      UNION ALL SELECT DISTINCT article_id, 0 FROM fake_news)"""

MERGE_NEW_ARTICLES_SQL = INGEST_ARTICLES_SQL



SUBJECT_ONLY_BASELINE_SQL = "WITH " + CORPUS_SQL + f""",
docs AS (
  SELECT doc_id, label, split, lower(regexp_replace(subject, '{_TRIM}', '', 'g')) AS subject
  FROM split_corpus
),
train AS (SELECT * FROM docs WHERE split = 'train'),
majority AS (
  SELECT subject, CASE WHEN count(*) FILTER (WHERE label = 1) >= count(*) FILTER (WHERE label = 0)
                  THEN 1 ELSE 0 END AS guess
  FROM train GROUP BY subject
),
overall AS (
  SELECT CASE WHEN count(*) FILTER (WHERE label = 1) >= count(*) FILTER (WHERE label = 0)
         THEN 1 ELSE 0 END AS fallback FROM train
)
SELECT d.split, count(*) AS n_articles,
       count(*) FILTER (WHERE m.guess IS NULL) AS n_unseen,
       avg(CASE WHEN coalesce(m.guess, o.fallback) = d.label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM docs d LEFT JOIN majority m ON d.subject IS NOT DISTINCT FROM m.subject, overall o
GROUP BY d.split"""


def _stratified_draw_sql(src: str, out_tenths: int, name: str) -> str:
    """CTEs of one stratified draw over ``src`` (``doc_id, label``) that sets aside
    ``ceil(out_tenths / 10 * N)`` rows; ``<name>`` holds the kept rows. Quotas use integer
    arithmetic: floor shares, then the leftover places by largest remainder, ties by label."""
    return f"""
{name}_n AS (SELECT count(*) AS n, (count(*) * {out_tenths} + 9) // 10 AS t FROM {src}),
{name}_c AS (
  SELECT k.label, count(*) * (any_value(n.n) - any_value(n.t)) AS num, any_value(n.n) AS n,
         any_value(n.n) - any_value(n.t) AS keep
  FROM {src} k, {name}_n n GROUP BY k.label
),
{name}_q AS (
  SELECT label, num // n + CASE WHEN row_number() OVER (ORDER BY num % n DESC, label)
                                    <= keep - sum(num // n) OVER () THEN 1 ELSE 0 END AS quota
  FROM {name}_c
),
{name}_r AS (
  SELECT doc_id, label,
         row_number() OVER (PARTITION BY label ORDER BY md5('42:' || doc_id), doc_id) AS rk
  FROM {src}
),
{name} AS (SELECT r.doc_id, r.label FROM {name}_r r JOIN {name}_q q USING (label)
           WHERE r.rk <= q.quota)"""


THREE_WAY_SPLIT_SQL = "WITH keys AS (\n" + """  SELECT DISTINCT article_id AS doc_id, 1 AS label FROM real_news
  UNION ALL SELECT DISTINCT article_id AS doc_id, 0 AS label FROM fake_news
),""" + _stratified_draw_sql("keys", 2, "kept") + ",\n" + \
    _stratified_draw_sql("kept", 3, "trained") + """
SELECT k.doc_id, k.label,
       CASE WHEN kp.doc_id IS NULL THEN 'test' WHEN tr.doc_id IS NOT NULL THEN 'train'
            ELSE 'validation' END AS split
FROM keys k LEFT JOIN kept kp USING (doc_id) LEFT JOIN trained tr USING (doc_id)"""
