"""Evaluation of scored rows: cross-entropy and accuracy, confusion counts and the per-class
classification report.

A score is the probability of class 1; it predicts 1 when it exceeds the cutoff, so exactly 0.5
predicts 0. Rows whose score is null or NaN are left out (in Spark ``NaN > 0.5`` is true, so
they must be removed before thresholding). Every metric is a grouped aggregate with map-side
combining; the report is built from per-group counts, never from rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CUTOFF = 0.5
EPSILON = 1e-7


def usable_scores(df: DataFrame, score: str = "score") -> DataFrame:
    """Distinct rows with a score that is neither null nor NaN."""
    return df.distinct().where(F.col(score).isNotNull() & ~F.isnan(F.col(score)))


def predicted_class(score: Column | str, cutoff: float = CUTOFF) -> Column:
    """1 when the score exceeds ``cutoff``, else 0 (null or NaN scores give null)."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s.isNull() | F.isnan(s), F.lit(None).cast("int")).when(
        s > F.lit(cutoff), F.lit(1)).otherwise(F.lit(0))


def threshold_scores(df: DataFrame, cutoff: float = CUTOFF, score: str = "score",
                     name: str = "predicted") -> DataFrame:
    """Set the boolean ``predicted`` to ``score > cutoff``; a NaN score is not a prediction."""
    s = F.col(score)
    return df.withColumn(name, F.when(s.isNull() | F.isnan(s), F.lit(None).cast("boolean"))
                         .otherwise(s > F.lit(cutoff)))


def cross_entropy(label: Column, score: Column, eps: float = EPSILON) -> Column:
    """``-(y ln p + (1 - y) ln(1 - p))`` with p clipped to ``[eps, 1 - eps]``."""
    p = F.least(F.greatest(score, F.lit(eps)), F.lit(1.0 - eps))
    y = label.cast("double")
    return -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))


def evaluate_scores(df: DataFrame, by: Sequence[str] = ("split",), label: str = "label",
                    score: str = "score", cutoff: float = CUTOFF) -> DataFrame:
    """Per group: ``n``, mean cross-entropy ``loss`` and ``accuracy`` of ``score > cutoff``."""
    correct = (predicted_class(score, cutoff) == F.col(label)).cast("double")
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(cross_entropy(F.col(label), F.col(score))).alias("loss"),
        F.avg(correct).alias("accuracy"))


def accuracy_by(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "score",
                cutoff: float = CUTOFF) -> DataFrame:
    """Per group: ``accuracy`` of ``score > cutoff`` and ``n`` rows."""
    correct = (predicted_class(score, cutoff) == F.col(label)).cast("double")
    return df.groupBy(*by).agg(F.avg(correct).alias("accuracy"), F.count(F.lit(1)).alias("n"))


def confusion_counts(df: DataFrame, by: Sequence[str], label: str = "label",
                     score: str = "score", cutoff: float = CUTOFF) -> DataFrame:
    """Rows per group, true label and predicted class."""
    return (df.withColumn("predicted", predicted_class(score, cutoff))
            .groupBy(*by, label, "predicted").agg(F.count(F.lit(1)).alias("n")))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def classification_report(df: DataFrame, by: Sequence[str] = ("run_id",), label: str = "label",
                          score: str = "score", cutoff: float = CUTOFF) -> DataFrame:
    """Per group: precision, recall, F1 and support of every class found in the labels or the
    predictions, then ``accuracy``, ``macro avg`` and ``weighted avg`` rows; 0/0 is 0."""
    by = list(by)
    pairs = confusion_counts(df, by, label, score, cutoff)
    as_true = pairs.select(*by, F.col(label).alias("c"), F.col("n").alias("support"),
                           F.lit(0).cast("long").alias("pred"),
                           F.when(F.col(label) == F.col("predicted"), F.col("n"))
                           .otherwise(F.lit(0)).cast("long").alias("tp"))
    as_pred = pairs.select(*by, F.col("predicted").alias("c"), F.lit(0).cast("long").alias("support"),
                           F.col("n").alias("pred"), F.lit(0).cast("long").alias("tp"))
    per_class = (as_true.unionByName(as_pred).groupBy(*by, "c")
                 .agg(F.sum("support").alias("support"), F.sum("pred").alias("pred"),
                      F.sum("tp").alias("tp")))
    p = _ratio(F.col("tp"), F.col("pred"))
    r = _ratio(F.col("tp"), F.col("support"))
    classes = per_class.select(*by, F.col("c").cast("string").alias("class"),
                               p.alias("precision"), r.alias("recall"),
                               _ratio(2 * p * r, p + r).alias("f1"),
                               F.col("support").cast("long"), F.col("tp"))
    totals = classes.groupBy(*by).agg(
        F.sum("support").alias("_n"), F.sum("tp").alias("_tp"), F.count(F.lit(1)).alias("_k"),
        F.sum("precision").alias("_p"), F.sum("recall").alias("_r"), F.sum("f1").alias("_f"),
        F.sum(F.col("precision") * F.col("support")).alias("_wp"),
        F.sum(F.col("recall") * F.col("support")).alias("_wr"),
        F.sum(F.col("f1") * F.col("support")).alias("_wf"))
    acc = _ratio(F.col("_tp"), F.col("_n"))

    def row(name: str, p: Column, r: Column, f: Column) -> Column:
        return F.struct(F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"))

    k = F.col("_k")
    summary = totals.select(*by, F.explode(F.array(
        row("accuracy", acc, acc, acc),
        row("macro avg", F.col("_p") / k, F.col("_r") / k, F.col("_f") / k),
        row("weighted avg", _ratio(F.col("_wp"), F.col("_n")), _ratio(F.col("_wr"), F.col("_n")),
            _ratio(F.col("_wf"), F.col("_n"))))).alias("_s"),
        F.col("_n").cast("long").alias("support"))
    summary = summary.select(*by, "_s.*", "support")
    return classes.drop("tp").unionByName(summary)
