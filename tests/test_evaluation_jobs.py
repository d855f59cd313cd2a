"""Log and score jobs against their reference SQL at scale 0.01, plus hand-worked cases of
early stopping and the classification report."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from textlake.operators.metrics import classification_report, evaluate_scores
from textlake.operators.training_log import early_stop
from textlake.plans import evaluation_jobs as ej
from tests.oracle import assert_same

CASES = [
    ("latest_epoch_log", ej.latest_epoch_log, ej.LATEST_EPOCH_LOG_SQL),
    ("training_curve", ej.training_curve, ej.TRAINING_CURVE_SQL),
    ("early_stop_epoch", ej.early_stop_epoch, ej.EARLY_STOP_EPOCH_SQL),
    ("epoch_durations", ej.epoch_durations, ej.EPOCH_DURATIONS_SQL),
    ("run_metrics", ej.run_metrics, ej.RUN_METRICS_SQL),
    ("confusion_counts", ej.confusion_counts, ej.CONFUSION_COUNTS_SQL),
    ("best_run_per_family", ej.best_run_per_family, ej.BEST_RUN_PER_FAMILY_SQL),
    ("replica_spread", ej.replica_spread, ej.REPLICA_SPREAD_SQL),
    ("holdout_report_by_run", ej.holdout_report_by_run, ej.HOLDOUT_REPORT_BY_RUN_SQL),
    ("article_vote_accuracy", ej.article_vote_accuracy, ej.ARTICLE_VOTE_ACCURACY_SQL),
    ("most_wrong_chunks", ej.most_wrong_chunks, ej.MOST_WRONG_CHUNKS_SQL),
    ("calibration_bins", ej.calibration_bins, ej.CALIBRATION_BINS_SQL),
    ("holdout_accuracy_without_copies", ej.holdout_accuracy_without_copies,
     ej.HOLDOUT_ACCURACY_WITHOUT_COPIES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, sf001, name, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001) > 0


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_on_odd_rows(spark, data_root, name, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_same(job(spark, odd), sql, odd)


@pytest.mark.parametrize("losses,stop,early", [
    ([0.60, 0.58, 0.57, 0.56, 0.10], 4, True),
    ([0.60, 0.57, 0.54, 0.53, 0.52, 0.51, 0.10], 6, True),
    ([0.60, 0.50, 0.40], 3, False),
    ([None, None, None, 0.2], 3, True),
])
def test_early_stop_cases(spark, losses, stop, early):
    rows = [(1, "r", i + 1, loss) for i, loss in enumerate(losses)]
    df = spark.createDataFrame(rows, "trial_id long, run_id string, epoch int, loss double")
    got = early_stop(df).first()
    assert (got["stop_epoch"], got["stopped_early"]) == (stop, early)


def _brute_stop(losses):
    best, wait = math.inf, 0
    for epoch, loss in losses:
        if loss is not None and loss < best - 0.05:
            best, wait = loss, 0
        else:
            wait += 1
        if wait >= 3:
            return epoch, (None if best == math.inf else best), True
    return losses[-1][0], (None if best == math.inf else best), False


def test_early_stop_epoch_brute_force(spark, sf001):
    log = ej.latest_epoch_log(spark, sf001).where("split = 'train'").collect()
    trials = {}
    for r in log:
        trials.setdefault(r["trial_id"], []).append((r["epoch"], r["loss"]))
    got = {r["trial_id"]: r for r in ej.early_stop_epoch(spark, sf001).collect()}
    assert set(got) == set(trials)
    for t, losses in trials.items():
        stop, best, early = _brute_stop(sorted(losses))
        assert got[t]["stop_epoch"] == stop and got[t]["stopped_early"] == early
        assert (got[t]["best_loss"] is None) == (best is None)
        if best is not None:
            assert math.isclose(got[t]["best_loss"], best)


def test_report_hand_worked(spark):
    rows = [("r", 1, 0.9), ("r", 1, 0.8), ("r", 1, 0.5), ("r", 0, 0.6), ("r", 0, 0.1)]
    df = spark.createDataFrame(rows, "run_id string, label int, score double")
    got = {r["class"]: (round(r["precision"], 6), round(r["recall"], 6), round(r["f1"], 6),
                        r["support"]) for r in classification_report(df).collect()}
    assert got == {"0": (0.5, 0.5, 0.5, 2), "1": (0.666667, 0.666667, 0.666667, 3),
                   "accuracy": (0.6, 0.6, 0.6, 5), "macro avg": (0.583333, 0.583333, 0.583333, 5),
                   "weighted avg": (0.6, 0.6, 0.6, 5)}
    ev = evaluate_scores(df, ["run_id"]).first()
    assert round(ev["accuracy"], 6) == 0.6 and round(ev["loss"], 6) == 0.408660


def test_resume_plan(spark, sf001):
    plan = {r["run_id"]: r for r in ej.restart_plan(spark, sf001).collect()}
    assert len(plan) == 34
    for r in plan.values():
        assert r["status"] in ("finished", "resume", "start")
        if r["status"] == "resume":
            assert r["resume_epoch"] == r["last_epoch"] + 1 <= r["epochs"]
        if r["status"] == "start":
            assert r["resume_epoch"] == 1
