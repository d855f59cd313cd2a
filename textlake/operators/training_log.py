"""Training logs: the last logged values after restarts, early stopping, learning curves and
epoch timing.

A trial's log is small (one row per epoch and split), so per-trial logic runs as array
functions over that trial's rows gathered in epoch order: bounded groups, evaluated on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PATIENCE = 3
MIN_DELTA = 0.05
LOG_KEY = ("trial_id", "epoch", "split")


def latest_log(df: DataFrame) -> DataFrame:
    """One row per ``(trial_id, epoch, split)``: the one logged last; exact repeats count once."""
    w = Window.partitionBy(*LOG_KEY).orderBy(F.col("logged_at").desc())
    return (df.distinct().withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def early_stop(df: DataFrame, patience: int | Column = PATIENCE,
               min_delta: float | Column = MIN_DELTA, loss: str = "loss") -> DataFrame:
    """Per trial of a one-split log: the epoch at which early stopping ends it.

    ``patience`` and ``min_delta`` may be columns of the log that hold each run's own settings.

    ``best`` starts at +infinity; an epoch improves when ``loss < best - min_delta`` and only
    then moves ``best``; a null loss never improves. After ``patience`` epochs in a row without
    improvement the trial stops at that epoch; otherwise it runs to its last logged epoch.
    """
    epochs = F.array_sort(F.collect_list(F.struct(F.col("epoch"), F.col(loss).alias("loss"))))
    start = F.struct(F.lit(float("inf")).alias("best"), F.lit(0).alias("wait"),
                     F.lit(None).cast("int").alias("stop"), F.lit(None).cast("int").alias("last"))

    def step(acc, e):
        better = e["loss"].isNotNull() & (e["loss"] < acc["best"] - F.col("_delta"))
        wait = F.when(better, F.lit(0)).otherwise(acc["wait"] + 1)
        running = acc["stop"].isNull()
        return F.when(running, F.struct(
            F.when(better, e["loss"]).otherwise(acc["best"]).alias("best"),
            wait.alias("wait"),
            F.when(wait >= F.col("_patience"), e["epoch"]).alias("stop"),
            e["epoch"].alias("last"))).otherwise(acc)

    grouped = df.groupBy("trial_id", "run_id").agg(
        epochs.alias("_e"), F.first(F.lit(patience)).alias("_patience"),
        F.first(F.lit(min_delta)).alias("_delta"))
    folded = grouped.select("trial_id", "run_id", F.aggregate("_e", start, step).alias("_s"))
    best = F.col("_s.best")
    return folded.select(
        "trial_id", "run_id",
        F.coalesce(F.col("_s.stop"), F.col("_s.last")).cast("int").alias("stop_epoch"),
        F.when(best == F.lit(float("inf")), F.lit(None).cast("double")).otherwise(best)
        .alias("best_loss"),
        F.col("_s.stop").isNotNull().alias("stopped_early"))


def learning_curve(df: DataFrame) -> DataFrame:
    """Per run, epoch and split: trials, mean non-null loss and mean accuracy."""
    return df.groupBy("run_id", "epoch", "split").agg(
        F.count(F.lit(1)).alias("n_trials"), F.avg("loss").alias("mean_loss"),
        F.avg("accuracy").alias("mean_accuracy"))


def epoch_gaps(df: DataFrame) -> DataFrame:
    """Seconds between the log times of epoch e and e - 1 of the same trial, where both exist."""
    w = Window.partitionBy("trial_id").orderBy("epoch")
    prev_epoch = F.lag("epoch").over(w)
    prev_time = F.lag("logged_at").over(w)
    gaps = df.select("trial_id", "run_id", "epoch", prev_epoch.alias("_pe"),
                     (F.unix_micros(F.col("logged_at")) - F.unix_micros(prev_time))
                     .alias("_us"))
    return gaps.where(F.col("_pe") == F.col("epoch") - 1).select(
        "trial_id", "run_id", "epoch", (F.col("_us") / F.lit(1e6)).alias("seconds"))
