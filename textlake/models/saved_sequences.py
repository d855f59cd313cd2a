"""Saved sequence classifiers: one folder with the weights, the vocabulary and every setting.

The folder is all that a later job needs to score raw articles: it cuts, cleans, encodes and pads
them as the training job did, and builds the model with the factory whose name the settings hold.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from importlib import import_module

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlake.models.sequence_training import read_weights, score_rows, write_weights
from textlake.operators.chunks import chunk_words, clean_chunks
from textlake.operators.sequences import cap_vocabulary, encode_tokens, pad_rows
from textlake.functions.text import tokenize_words

_RUN = "saved"


def _named(make_model: Callable) -> str:
    """The factory's importable name; a factory without one cannot be found again."""
    name = f"{make_model.__module__}:{make_model.__qualname__}"
    if "<" in name or make_model.__module__ == "__main__":
        raise ValueError(f"{name} cannot be imported by another job; define it in a module")
    return name


def _factory(name: str) -> Callable:
    module, _, attribute = name.partition(":")
    found = import_module(module)
    for part in attribute.split("."):
        found = getattr(found, part)
    return found


def save_sequence_model(vocab: DataFrame, weights: list[np.ndarray], config: Mapping,
                        make_model: Callable, chunk_size: int, max_len: int, folder: str) -> None:
    """Write a trained model to ``folder``, which must not hold one yet.

    ``vocab`` is the vocabulary it was trained with, ``config`` what ``make_model`` built it from,
    ``chunk_size`` and ``max_len`` the words of a chunk and the ids of a row. The settings come
    last: a folder without them is not a whole model.
    """
    spark = vocab.sparkSession
    settings = {"make_model": _named(make_model), "config": dict(config), "chunk_words": chunk_size,
                "max_len": max_len, "shapes": [list(w.shape) for w in weights]}
    (cap_vocabulary(vocab, int(config["num_words"])).select("token", "token_id")
     .write.mode("error").parquet(f"{folder}/vocabulary"))
    write_weights(spark, _RUN, weights, f"{folder}/weights")
    (spark.createDataFrame([(json.dumps(settings),)], "value string").coalesce(1)
     .write.mode("error").text(f"{folder}/settings"))


def score_saved_model(spark: SparkSession, folder: str, articles: DataFrame) -> DataFrame:
    """Probability of class 1 of every chunk of ``articles`` (``doc_id``, raw ``text``) under the
    model in ``folder``: ``doc_id, chunk_id, score``.

    Chunks without a known word are scored too; a null or blank text has no chunks. Other columns
    are ignored.
    """
    settings = json.loads(spark.read.text(f"{folder}/settings").first()[0])
    config, max_len = settings["config"], settings["max_len"]
    make_model = _factory(settings["make_model"])
    shapes = {_RUN: [tuple(s) for s in settings["shapes"]]}
    weights = read_weights(spark.read.parquet(f"{folder}/weights"), shapes)
    chunks = clean_chunks(chunk_words(articles.select("doc_id", "text"), settings["chunk_words"]))
    tokens = chunks.select("doc_id", "chunk_id", tokenize_words(F.col("text")).alias("tokens"))
    ids = pad_rows(encode_tokens(tokens, spark.read.parquet(f"{folder}/vocabulary"), ["doc_id", "chunk_id"],
                                 num_words=int(config["num_words"]), broadcast_vocab=True), max_len)
    return score_rows(ids, weights, make_model, {_RUN: config}, width=max_len).drop("run_id")
