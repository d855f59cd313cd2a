"""Quality rules: text statistics, and boilerplate found by how many documents of a host share a line.

A normalised line that occurs in too many documents of one host is boilerplate and is removed; a
document that has too few words left is rejected. Documents that look like copies of each other
count once, so that the text of a much-copied document doesn't turn into boilerplate. Copies are told
by a line that few documents have, because documents of one template share all the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlake.llm.common import SPACE, read_table, row_keys, words, written

MIN_WORDS = 20
#: Per cent of the words that may stand in windows that the text repeats.
MAX_REPEATED = 30
REPEAT_WINDOW = 8
#: A line is boilerplate in more documents of its host than either limit.
LINE_DOCUMENTS = 10
LINE_SHARE = 0.05
#: Share of its words that a document must keep.
MIN_LEFT = 0.2


def normalised_line(line: Column) -> Column:
    """The letters of a line in lower case, with one space for anything between them."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}]+", " "))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` (words inside windows of eight that occur more than once in the text).

    Null text has no words. The windows are hashed and sorted within their row, and only in texts
    where any window repeats.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    worded = F.filter(_lines(F.col(text_col)), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    hashed = docs.withColumn("_runs", F.transform(words(F.col(text_col)), lambda w: F.xxhash64(w)))
    for size in (1, 2, 4):  # a run of twice the size is a pair of runs
        later = F.slice("_runs", size + 1, F.greatest(F.size("_runs") - size, F.lit(0)))
        hashed = hashed.withColumn("_runs", F.zip_with("_runs", later, lambda a, b: F.xxhash64(a, b)))
    placed = F.sort_array(F.transform("_runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    again = F.filter("_placed", lambda x, i: (x["run"] == F.get("_placed", i - 1)["run"])
                     | (x["run"] == F.get("_placed", i + 1)["run"]))
    covered = F.aggregate(
        F.sort_array(F.transform(again, lambda x: x["at"])),
        F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_WINDOW).alias("last")),
        lambda seen, at: F.struct((seen["n"] + F.least(F.lit(REPEAT_WINDOW), at - seen["last"])).alias("n"),
                                  at.alias("last")),
        lambda seen: seen["n"])
    return (hashed
            .withColumn("n_words", F.size("_runs").cast("long"))
            .withColumn("_runs", F.slice("_runs", 1, F.greatest(F.size("_runs") - (REPEAT_WINDOW - 1), F.lit(0))))
            .withColumn("_placed", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), placed))
            .withColumns({
                "word_chars": F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
                "n_dup_lines": (F.size(worded) - F.size(F.array_distinct(worded))).cast("long"),
                "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long")})
            .drop("_runs", "_placed"))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    line_documents: int = LINE_DOCUMENTS, line_share: float = LINE_SHARE,
                    min_left: float = MIN_LEFT) -> DataFrame:
    """One row per row of ``docs``: its id, the statistics, ``base_failed``, ``n_removed_words``,
    ``removed_lines`` (hashes of its boilerplate lines), ``kept``, and the row's keys.

    ``base_failed`` documents have under 20 words or repeat over 30 % of them. Others are kept if
    removing boilerplate leaves at least 20 words and ``min_left`` of them. Null and empty texts
    fail; rows with a null host form a host of their own; repeated rows are judged alike; an empty
    table gives an empty result. Only the three named columns are read.
    """
    line = F.transform(_lines(F.col("text")), lambda x: F.struct(
        normalised_line(x).alias("text"), F.size(words(x)).alias("n_words")))
    hashed = F.transform(F.filter("_lines", lambda x: x["text"] != ""),
                         lambda x: F.struct(F.xxhash64(x["text"]).alias("line"), x["n_words"].alias("n_words")))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(host_col).alias("host"))
    measured = written(
        text_statistics(rows).withColumn("_lines", line).withColumn("lines", hashed)
        .select(F.monotonically_increasing_id().alias("row"), *row_keys("id", "text", "host"), "id", F.xxhash64("host").alias("host"), "n_words",
                "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines"), "text_statistics")

    lines = measured.select("row", "host", F.inline("lines"))
    sizes = measured.groupBy("host").agg(F.count(F.lit(1)).alias("n_host"))

    def over_limits(seen: DataFrame) -> DataFrame:
        return (seen.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n_documents"))
                .where(F.col("n_documents") > line_documents).join(sizes, "host")
                .where(F.col("n_documents") > line_share * F.col("n_host")).select("host", "line"))

    # Only lines in enough documents, copies included, can be boilerplate. A document is told from
    # others by its least line that isn't among them, or by its least line if all are: copies share it.
    own = F.transform("lines", lambda x: x["line"])
    common = written(over_limits(measured.select("host", F.explode(F.array_distinct(own)).alias("line"))), "common_lines")
    held = written(lines.join(common, ["host", "line"]).groupBy("row").agg(F.collect_set("line").alias("common")), "held_lines")
    told = (measured.select("row", "host", own.alias("own")).join(held, "row")
            .withColumn("document", F.coalesce(F.array_min(F.array_except("own", "common")), F.array_min("own"))))
    frequent = over_limits(told.select("host", F.explode("common").alias("line"), "document").distinct())
    removed = (lines.join(frequent, ["host", "line"])
               .groupBy("row").agg(F.sum("n_words").alias("n_removed_words"),
                                   F.collect_set("line").alias("removed_lines")))
    left = F.col("n_words") - F.col("n_removed_words")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (measured.drop("lines", "host").join(removed, "row", "left").drop("row")
            .fillna(0, ["n_removed_words"]).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (left >= MIN_WORDS) & (left >= min_left * F.col("n_words")))
            .withColumnRenamed("id", id_col))


def apply_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                host_col: str = "source", **limits) -> DataFrame:
    """The rows of ``docs`` that are kept, with boilerplate lines taken out of ``text_col``.

    See :func:`judge_documents`; all other columns pass through unchanged.
    """
    verdicts = (judge_documents(docs, id_col, text_col, host_col, **limits).where("kept")
                .select("_k1", "_k2", "removed_lines").dropDuplicates(["_k1", "_k2"]))
    rest = F.filter(_lines(F.col(text_col)),
                    lambda x: ~F.array_contains("removed_lines", F.xxhash64(normalised_line(x))))
    keys = row_keys(id_col, text_col, host_col)
    return (docs.select("*", *keys).join(verdicts, ["_k1", "_k2"])
            .withColumn(text_col, F.when(F.col("removed_lines").isNull(), F.col(text_col))
                        .otherwise(F.array_join(rest, "\n"))).select(*docs.columns))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return judge_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_removed_words")
