"""Jobs over training logs and chunk scores: clean logs, early stopping, learning curves, epoch
timing, per-run metrics, confusion counts, classification reports, family winners, replica
spread and the restart plan of an interrupted sweep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlake.operators.metrics import (
    accuracy_by,
    classification_report,
    confusion_counts as confusion,
    evaluate_scores,
    predicted_class,
    usable_scores,
)
from textlake.operators.training_log import (
    MIN_DELTA,
    PATIENCE,
    early_stop,
    epoch_gaps,
    latest_log,
    learning_curve,
)
from textlake.functions.text import is_blank, tokenize_whitespace
from textlake.operators.corpus import REAL, deduplicate, label_feeds, split_source_prefix
from textlake.operators.duplicates import text_digest
from textlake.plans.pipeline import CORPUS_SQL, WHITESPACE_TOKEN_RE2, corpus
from textlake.session import work_path
from textlake.sources.feeds import read_feeds, read_table

LOG_COLUMNS = ["trial_id", "run_id", "epoch", "split", "n", "loss", "accuracy", "logged_at"]
CONFIG = ["family", "units", "epochs", "batch_size", "chunk_words"]


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_log(read_table(spark, data_dir, "epoch_log"))


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_scores(read_table(spark, data_dir, "chunk_scores"))


def latest_epoch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trial, epoch and split with the values logged last after restarts."""
    return _log(spark, data_dir).select(*LOG_COLUMNS)


def early_stop_epoch(spark: SparkSession, data_dir: str, patience: int = PATIENCE,
                     min_delta: float = MIN_DELTA) -> DataFrame:
    """Per trial, the epoch at which early stopping on training loss ends it, the best loss and
    whether it stopped before its last logged epoch."""
    train = _log(spark, data_dir).where(F.col("split") == "train")
    return early_stop(train, patience, min_delta)


def training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean loss and accuracy per run, epoch and split over all trials."""
    return learning_curve(_log(spark, data_dir))


def epoch_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the number of consecutive-epoch gaps of its training rows and their mean."""
    gaps = epoch_gaps(_log(spark, data_dir).where(F.col("split") == "train"))
    return gaps.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_gaps"),
                                      F.avg("seconds").alias("mean_seconds"))


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and split: rows, mean cross-entropy and accuracy of the chunk scores."""
    return evaluate_scores(_scores(spark, data_dir), ["run_id", "split"])


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per run, split, true label and predicted class."""
    return confusion(_scores(spark, data_dir), ["run_id", "split"])


def holdout_report_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the classification report of its holdout chunk predictions."""
    hold = _scores(spark, data_dir).where(F.col("split") == "holdout")
    return classification_report(hold, ["run_id"])


def _holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    hold = _scores(spark, data_dir).where(F.col("split") == "holdout")
    runs = read_table(spark, data_dir, "sweep_runs")
    return accuracy_by(hold, ["run_id"]).join(runs, "run_id")


def best_run_per_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model family, the run with the highest holdout accuracy, ties to the smallest run_id.

    The window runs over one row per run, a table bounded by the number of configurations.
    """
    acc = _holdout_accuracy(spark, data_dir)
    w = Window.partitionBy("family").orderBy(F.col("accuracy").desc(), F.col("run_id").asc())
    return (acc.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("family", "run_id", "accuracy", "n"))


def replica_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configuration with two or more scored runs: runs, mean and population standard
    deviation of their holdout accuracies. A null chunk size is a configuration of its own."""
    acc = _holdout_accuracy(spark, data_dir)
    return (acc.groupBy(*CONFIG).agg(F.count(F.lit(1)).alias("n_runs"),
                                     F.avg("accuracy").alias("mean_accuracy"),
                                     F.stddev_pop("accuracy").alias("std_accuracy"))
            .where(F.col("n_runs") >= 2))


def restart_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where an interrupted sweep stands, one row per configured run.

    A run's progress is its most recently logged trial: its last logged training epoch and
    whether early stopping, with the run's own settings, has already ended it. A run is
    ``finished`` when it stopped early or reached its configured epochs, ``resume`` (from the epoch
    after its last logged one) when it has a trial that is not finished, and ``start`` when nothing
    was logged.
    """
    log = _log(spark, data_dir).where(F.col("split") == "train")
    runs = read_table(spark, data_dir, "sweep_runs").select(
        "run_id", "family", "epochs", "patience", "min_delta")
    last_trial = (log.groupBy("run_id").agg(
        F.max_by("trial_id", F.struct("logged_at", "trial_id")).alias("trial_id")))
    trials = log.join(last_trial, ["run_id", "trial_id"], "left_semi").join(
        runs.select("run_id", "patience", "min_delta"), "run_id")
    plan = runs.join(early_stop(trials, F.col("patience"), F.col("min_delta")), "run_id", "left")
    last = F.col("stop_epoch")
    done = F.col("stopped_early") | (last >= F.col("epochs"))
    status = (F.when(F.col("trial_id").isNull(), F.lit("start"))
              .when(done, F.lit("finished")).otherwise(F.lit("resume")))
    resume_at = (F.when(F.col("trial_id").isNull(), F.lit(1))
                 .when(done, F.lit(None).cast("int")).otherwise(last + 1))
    return plan.select("run_id", "family", "epochs", "trial_id",
                       last.alias("last_epoch"), status.alias("status"),
                       resume_at.cast("int").alias("resume_epoch"))


def most_wrong_chunks(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` holdout chunks that each run got most wrong, with the article's headline, subject
    and the chunk's own words.

    Every task keeps the ``k`` worst chunks of each run before anything is shuffled for the ranking,
    so no task sorts all rows of a run. What is left, ``k`` rows a run, is then sent to the feeds,
    where only the articles it names are cut into words.
    """
    wrong = _scores(spark, data_dir).where(
        (F.col("split") == "holdout") & ((F.col("score") > 0.5) != (F.col("label") == 1)))
    order = Window.partitionBy("run_id").orderBy(
        F.abs(F.col("score") - F.col("label")).desc(), "article_id", "chunk_id")
    runs = read_table(spark, data_dir, "sweep_runs").select("run_id", "chunk_words", F.lit(True).alias("_known"))
    worst = (wrong.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
             .join(F.broadcast(runs), "run_id", "left"))
    path = work_path(spark, "most_wrong_chunks")
    worst.write.mode("error").parquet(path)
    worst = spark.read.parquet(path)
    real, fake = read_feeds(spark, data_dir)
    named = label_feeds(real, fake).join(F.broadcast(worst.select("article_id").distinct()), "article_id", "left_semi")
    articles = split_source_prefix(deduplicate(named), only_label=REAL).select(
        "article_id", "title", "subject", tokenize_whitespace(F.col("text")).alias("_words"))
    size = F.coalesce("chunk_words", F.greatest(F.size("_words"), F.lit(1)))
    block = F.slice("_words", F.col("chunk_id") * size + 1, size)
    text = F.when(F.col("_known") & (F.size("_words") > F.col("chunk_id") * size), F.array_join(block, " "))
    return worst.join(articles, "article_id", "left").select(
        "run_id", "rank", "article_id", "chunk_id", "label", "score", "title", "subject", text.alias("text"))


def article_vote_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and split, accuracy of chunks and of articles whose chunk scores are averaged.

    The reported chunk metrics count chunks; a reader who classifies whole articles averages the
    usable scores of an article's chunks and applies the same cut-off. Chunks are grouped by
    ``article_id`` and ``label``, so an article whose chunks disagree on the label is judged once
    per label. Both levels are hash aggregates with map-side combining, so a run that holds a
    large share of the rows is pre-aggregated on every task before the shuffle.
    """
    scores = _scores(spark, data_dir)
    hit = (predicted_class("score") == F.col("label")).cast("long")
    articles = scores.groupBy("run_id", "split", "article_id", "label").agg(
        F.count(F.lit(1)).alias("_chunks"), F.sum(hit).alias("_hits"),
        F.avg("score").alias("_mean"))
    vote = (predicted_class("_mean") == F.col("label")).cast("double")
    return articles.groupBy("run_id", "split").agg(
        F.count(F.lit(1)).alias("n_articles"), F.sum("_chunks").cast("long").alias("n_chunks"),
        (F.sum("_hits") / F.sum("_chunks")).alias("chunk_accuracy"),
        F.avg(vote).alias("article_accuracy"))


def calibration_bins(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Per run and split, the usable scores in ``bins`` equal-width bins of ``[0, 1]``: rows,
    mean score and share of class 1, the table behind a reliability plot. Bin ``b`` holds scores
    in ``[b / bins, (b + 1) / bins)``; a score of 1 falls in the last bin."""
    scores = _scores(spark, data_dir)
    b = F.least(F.floor(F.col("score") * F.lit(float(bins))), F.lit(bins - 1)).cast("int")
    return scores.groupBy("run_id", "split", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"),
        F.avg(F.col("label").cast("double")).alias("positive_rate"))


def holdout_accuracy_without_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, holdout chunk accuracy with and without the articles whose body text is an
    exact copy of a training article of the same run, and how many holdout articles are copies.

    Copies across the split let a model be graded on text it was trained on. Texts are compared
    through a fixed-size digest (SHA-256 and length) of the corpus body, so the joins move 40
    bytes per article instead of the text; null and blank bodies are never copies. The article
    tables are distinct ``(run, split, article)`` keys, and every join is on a run and an
    article or digest, so no single key gathers a run's rows.
    """
    scores = _scores(spark, data_dir)
    digests = (corpus(spark, data_dir).where(~is_blank("text"))
               .select(F.col("doc_id").alias("article_id"), text_digest("text").alias("_digest")))
    arts = scores.select("run_id", "split", "article_id").distinct().join(digests, "article_id")
    train = arts.where(F.col("split") == "train").select("run_id", "_digest").distinct()
    copied = (arts.where(F.col("split") == "holdout")
              .join(train, ["run_id", "_digest"], "left_semi")
              .select("run_id", "article_id", F.lit(True).alias("_copy")).distinct())
    hold = scores.where(F.col("split") == "holdout").join(copied, ["run_id", "article_id"], "left")
    hit = (predicted_class("score") == F.col("label")).cast("double")
    clean = F.col("_copy").isNull()
    return hold.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"),
        F.count(F.when(clean, 1)).alias("n_without_copies"),
        F.avg(F.when(clean, hit)).alias("accuracy_without_copies"),
        F.count_distinct(F.when(~clean, F.col("article_id"))).alias("n_copied_articles"))


# Reference SQL (DuckDB dialect) for the jobs above.
_LATEST = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trial_id, epoch, split ORDER BY logged_at DESC) AS rn
    FROM (SELECT DISTINCT * FROM epoch_log))
  WHERE rn = 1
)"""

_SCORES = """
scores AS (
  SELECT *, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS predicted
  FROM (SELECT DISTINCT * FROM chunk_scores) WHERE score IS NOT NULL AND NOT isnan(score)
)"""

LATEST_EPOCH_LOG_SQL = "WITH " + _LATEST + """
SELECT trial_id, run_id, epoch, split, n, loss, accuracy, logged_at FROM latest"""

TRAINING_CURVE_SQL = "WITH " + _LATEST + """
SELECT run_id, epoch, split, count(*) AS n_trials, avg(loss) AS mean_loss,
       avg(accuracy) AS mean_accuracy
FROM latest GROUP BY run_id, epoch, split"""

EPOCH_DURATIONS_SQL = "WITH " + _LATEST + """
SELECT a.run_id, count(*) AS n_gaps,
       avg(epoch_us(a.logged_at) - epoch_us(b.logged_at)) / 1e6 AS mean_seconds
FROM latest a JOIN latest b ON a.trial_id = b.trial_id AND b.epoch = a.epoch - 1
WHERE a.split = 'train' AND b.split = 'train' GROUP BY a.run_id"""

RUN_METRICS_SQL = "WITH " + _SCORES + """
SELECT run_id, split, count(*) AS n,
       avg(-(label * ln(least(greatest(score, 1e-7), 1 - 1e-7))
             + (1 - label) * ln(1 - least(greatest(score, 1e-7), 1 - 1e-7)))) AS loss,
       avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM scores GROUP BY run_id, split"""

CONFUSION_COUNTS_SQL = "WITH " + _SCORES + """
SELECT run_id, split, label, predicted, count(*) AS n FROM scores GROUP BY ALL"""

_HOLDOUT_ACC = _SCORES + """,
acc AS (
  SELECT run_id, avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS accuracy,
         count(*) AS n
  FROM scores WHERE split = 'holdout' GROUP BY run_id
),
runs AS (SELECT * FROM acc JOIN sweep_runs USING (run_id))"""

BEST_RUN_PER_FAMILY_SQL = "WITH " + _HOLDOUT_ACC + """
SELECT family, run_id, accuracy, n FROM (
  SELECT *, row_number() OVER (PARTITION BY family ORDER BY accuracy DESC, run_id) AS rn FROM runs)
WHERE rn = 1"""

REPLICA_SPREAD_SQL = "WITH " + _HOLDOUT_ACC + """
SELECT family, units, epochs, batch_size, chunk_words, count(*) AS n_runs,
       avg(accuracy) AS mean_accuracy, stddev_pop(accuracy) AS std_accuracy
FROM runs GROUP BY family, units, epochs, batch_size, chunk_words HAVING count(*) >= 2"""

HOLDOUT_REPORT_BY_RUN_SQL = "WITH " + _SCORES + """,
hold AS (SELECT * FROM scores WHERE split = 'holdout'),
classes AS (SELECT DISTINCT run_id, label AS c FROM hold
            UNION SELECT DISTINCT run_id, predicted FROM hold),
per_class AS (
  SELECT k.run_id, k.c,
         count(*) FILTER (WHERE h.label = k.c AND h.predicted = k.c) AS tp,
         count(*) FILTER (WHERE h.predicted = k.c) AS pred,
         count(*) FILTER (WHERE h.label = k.c) AS support
  FROM classes k JOIN hold h USING (run_id) GROUP BY k.run_id, k.c
),
metrics AS (
  SELECT run_id, CAST(c AS VARCHAR) AS class,
         CASE WHEN pred = 0 THEN 0.0 ELSE tp / pred END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall, support, tp
  FROM per_class
),
rows_ AS (
  SELECT run_id, class, precision, recall,
         CASE WHEN precision + recall = 0 THEN 0.0
              ELSE 2 * precision * recall / (precision + recall) END AS f1, support, tp
  FROM metrics
),
tot AS (SELECT run_id, sum(support) AS n, sum(tp) AS tp, avg(precision) AS p, avg(recall) AS r,
               avg(f1) AS f, sum(precision * support) / sum(support) AS wp,
               sum(recall * support) / sum(support) AS wr, sum(f1 * support) / sum(support) AS wf
        FROM rows_ GROUP BY run_id)
SELECT run_id, class, precision, recall, f1, CAST(support AS BIGINT) AS support FROM rows_
UNION ALL SELECT run_id, 'accuracy', tp / n, tp / n, tp / n, CAST(n AS BIGINT) FROM tot
UNION ALL SELECT run_id, 'macro avg', p, r, f, CAST(n AS BIGINT) FROM tot
UNION ALL SELECT run_id, 'weighted avg', wp, wr, wf, CAST(n AS BIGINT) FROM tot"""


ARTICLE_VOTE_ACCURACY_SQL = "WITH " + _SCORES + """,
articles AS (
  SELECT run_id, split, article_id, label, count(*) AS chunks,
         sum(CASE WHEN predicted = label THEN 1 ELSE 0 END) AS hits, avg(score) AS mean_score
  FROM scores GROUP BY run_id, split, article_id, label
)
SELECT run_id, split, count(*) AS n_articles, CAST(sum(chunks) AS BIGINT) AS n_chunks,
       sum(hits) / sum(chunks) AS chunk_accuracy,
       avg(CASE WHEN (CASE WHEN mean_score > 0.5 THEN 1 ELSE 0 END) = label THEN 1.0 ELSE 0.0 END)
         AS article_accuracy
FROM articles GROUP BY run_id, split"""

CALIBRATION_BINS_SQL = "WITH " + _SCORES + """
SELECT run_id, split, CAST(least(floor(score * 10.0), 9) AS INTEGER) AS bin, count(*) AS n,
       avg(score) AS mean_score, avg(CAST(label AS DOUBLE)) AS positive_rate
FROM scores GROUP BY ALL"""


HOLDOUT_ACCURACY_WITHOUT_COPIES_SQL = "WITH " + CORPUS_SQL + ",\n" + _SCORES + f""",
bodies AS (
  SELECT doc_id AS article_id, text FROM corpus
  WHERE text IS NOT NULL AND len(regexp_extract_all(text, '{WHITESPACE_TOKEN_RE2}')) > 0
),
arts AS (
  SELECT DISTINCT s.run_id, s.split, s.article_id, b.text
  FROM scores s JOIN bodies b USING (article_id)
),
copied AS (
  SELECT DISTINCT h.run_id, h.article_id FROM arts h
  WHERE h.split = 'holdout' AND EXISTS (
    SELECT 1 FROM arts t WHERE t.split = 'train' AND t.run_id = h.run_id AND t.text = h.text)
),
hold AS (
  SELECT s.*, c.article_id IS NOT NULL AS is_copy
  FROM scores s LEFT JOIN copied c USING (run_id, article_id) WHERE s.split = 'holdout'
)
SELECT run_id, count(*) AS n,
       avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       count(*) FILTER (WHERE NOT is_copy) AS n_without_copies,
       avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) FILTER (WHERE NOT is_copy)
         AS accuracy_without_copies,
       count(DISTINCT article_id) FILTER (WHERE is_copy) AS n_copied_articles
FROM hold GROUP BY run_id"""

EARLY_STOP_EPOCH_SQL = "WITH RECURSIVE " + _LATEST + """,
t AS (
  SELECT trial_id, run_id, epoch, loss,
         row_number() OVER (PARTITION BY trial_id ORDER BY epoch) AS k
  FROM latest WHERE split = 'train'
),
walk AS (
  SELECT trial_id, run_id, k, epoch,
         CASE WHEN loss IS NOT NULL THEN loss ELSE 'inf'::DOUBLE END AS best,
         CASE WHEN loss IS NOT NULL THEN 0 ELSE 1 END AS wait
  FROM t WHERE k = 1
  UNION ALL
  SELECT t.trial_id, t.run_id, t.k, t.epoch,
         CASE WHEN t.loss IS NOT NULL AND t.loss < w.best - 0.05 THEN t.loss ELSE w.best END,
         CASE WHEN t.loss IS NOT NULL AND t.loss < w.best - 0.05 THEN 0 ELSE w.wait + 1 END
  FROM walk w JOIN t ON t.trial_id = w.trial_id AND t.k = w.k + 1
  WHERE w.wait < 3
)
SELECT trial_id, run_id, CAST(epoch AS INTEGER) AS stop_epoch,
       CASE WHEN best = 'inf'::DOUBLE THEN NULL ELSE best END AS best_loss,
       wait >= 3 AS stopped_early
FROM (SELECT *, row_number() OVER (PARTITION BY trial_id ORDER BY k DESC) AS last FROM walk)
WHERE last = 1"""

MOST_WRONG_CHUNKS_SQL = f"""
WITH feeds AS (
  SELECT DISTINCT article_id, title, subject,
         CASE WHEN strpos(text, ' -') > 0 THEN substr(text, strpos(text, ' -') + 2) ELSE text END AS text
  FROM real_news
  UNION ALL
  SELECT DISTINCT article_id, title, subject, text FROM fake_news
),
wrong AS (
  SELECT DISTINCT run_id, article_id, chunk_id, label, score FROM chunk_scores
  WHERE split = 'holdout' AND score IS NOT NULL AND NOT isnan(score) AND (score > 0.5) <> (label = 1)
),
worst AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_id ORDER BY abs(score - label) DESC, article_id, chunk_id)
                 AS INTEGER) AS rank
  FROM wrong QUALIFY rank <= 20
),
words AS (
  SELECT w.*, r.chunk_words, r.run_id IS NOT NULL AS known, f.title, f.subject,
         regexp_extract_all(f.text, '{WHITESPACE_TOKEN_RE2}') AS all_words
  FROM worst w LEFT JOIN sweep_runs r USING (run_id) LEFT JOIN feeds f USING (article_id)
)
SELECT run_id, rank, article_id, chunk_id, label, score, title, subject,
       CASE WHEN known AND len(all_words) > chunk_id * coalesce(chunk_words, greatest(len(all_words), 1))
            THEN array_to_string(all_words[chunk_id * coalesce(chunk_words, len(all_words)) + 1 :
                                           (chunk_id + 1) * coalesce(chunk_words, len(all_words))], ' ') END AS text
FROM words"""
