"""Chat formatting: conversations as one marked-up text each, checked by reading them back.

A turn is ``<s>[INST] role [/INST] text</s>``. The rendered text is parsed again by the same simple
grammar and compared with the source. Where they differ, strings that look like marks get a
backslash before their last sign, which the parser takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "<s>[INST] ", " [/INST] ", "</s>"
_MARK = r"(</?s|\[/?INST)(\\*)"


def escape(text: Column) -> Column:
    """``text`` with one more backslash in everything that looks like a mark, escaped or not."""
    return F.regexp_replace(text, _MARK + r"([>\]])", r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, _MARK + r"\\([>\]])", "$1$2$3")


def _segments(turns: Column, write) -> Column:
    """The rendered text in pieces; ``loss`` marks those that are an assistant's own text."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(F.concat(F.lit(OPEN), write(t["role"]), F.lit(MIDDLE)).alias("text"), F.lit(False).alias("loss")),
        F.struct(write(t["text"]).alias("text"), (t["role"] == "assistant").alias("loss")),
        F.struct(F.lit(CLOSE).alias("text"), F.lit(False).alias("loss")))))


def _joined(segments: str) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a rendered text: cut at each end mark, then at the first
    middle mark."""
    parts = F.slice(F.split(formatted, CLOSE), 1, F.greatest(F.size(F.split(formatted, CLOSE)) - 1, F.lit(0)))
    halves = F.transform(parts, lambda p: F.split(p, r" \[/INST\] ", 2))
    return F.transform(halves, lambda h: F.struct(
        unescape(F.substring(F.get(h, F.lit(0)), len(OPEN) + 1, 1 << 30)).alias("role"),
        unescape(F.coalesce(F.get(h, F.lit(1)), F.lit(""))).alias("text")))


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted``, ``segments`` (``text`` and ``loss``, which
    together make up ``formatted``) and the ``turns`` read back from it.

    Turns are ordered by ``turn_col`` (null first), then by role and text; repeated rows are repeated
    turns. Null roles and texts count as empty. Rows with a null id form one conversation; an empty
    table gives an empty result; other columns are not read. A conversation is one row, so it must
    fit into one task.
    """
    one = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                   F.coalesce(text_col, F.lit("")).alias("text"))
    source = turns.groupBy(F.col(id_col)).agg(F.sort_array(F.collect_list(one)).alias("_source")).withColumn(
        "_source", F.transform("_source", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))
    plain = source.withColumn("segments", _segments(F.col("_source"), lambda text: text)).withColumn("formatted", _joined("segments"))
    checked = plain.withColumn("turns", parse(F.col("formatted"))).withColumn("_same", F.col("turns") == F.col("_source"))
    escaped = (checked.withColumn("segments", F.when(F.col("_same"), F.col("segments"))
                                  .otherwise(_segments(F.col("_source"), escape)))
               .withColumn("formatted", F.when(F.col("_same"), F.col("formatted")).otherwise(_joined("segments")))
               .withColumn("turns", F.when(F.col("_same"), F.col("turns")).otherwise(parse(F.col("formatted")))))
    wrong = F.raise_error(F.lit("a conversation can't be read back from its text"))
    return escaped.select(id_col, F.when(F.col("turns") == F.col("_source"), F.col("formatted")).otherwise(wrong)
                          .alias("formatted"), "segments", "turns")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation: counts and digests of the turns and of the text under the loss mask, both
    read back from the formatted text."""
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return (format_conversations(turns).withColumn("loss", loss)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
