"""Language-model scores by partial matching: a byte-context trie with escapes and exclusion.

Training counts which byte follows each context of up to five bytes, over all training texts. A text
is scored byte by byte from the longest context that the trie holds: a byte seen there gets its share,
otherwise the model escapes to the next shorter context, leaving out the bytes that the longer one has
seen. Half a count of every byte seen goes to the escape (method D).

Texts are normalised first: A-Z in lower case, words joined by one space, one newline at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlake.llm.common import read_table, written
from textlake.session import ship_package

ORDER = 5
#: Frequent runs whose scores are broadcast; the others are joined.
HEAD_RUNS = 3_000_000
#: Trie nodes that a task looks runs up in, on average.
PART_NODES = 500_000
#: Contexts of up to this many bytes go to every task. Longer ones are dealt out by their last bytes,
#: so that all contexts of a run are in one part.
SHARED_ORDER = 2
#: Frequent words whose counts are broadcast; the others are joined.
HEAD_WORDS = 200_000
#: Bytes of text that a task turns into contexts at once.
CHUNK_BYTES = 4_000_000
END = b"\n"


def tokens(text: str | None) -> list[bytes]:
    """Lower-case words, split at ASCII white space; null has none."""
    return (text or "").encode().lower().split()


def grams(texts: list[bytes]) -> np.ndarray:
    """For every byte of the normalised texts, that byte and the five before it as one number.
    Before a text stand newlines, as after the end of another."""
    raw = np.frombuffer(b"".join(END * ORDER + t for t in texts), np.uint8)
    code = np.zeros(len(raw), np.uint64)
    for back in range(ORDER + 1):
        code[back:] |= raw[:len(raw) - back].astype(np.uint64) << np.uint64(8 * back)
    own = np.ones(len(raw), bool)
    starts = np.cumsum([0, *(len(t) + ORDER for t in texts[:-1])])
    own[(starts[:, None] + np.arange(ORDER)).ravel()] = False
    return code[own]


def _chunks(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Rows whose last item is a text, in lists of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1]) + ORDER
        if size >= CHUNK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def count_corpus(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word``, ``gram``, ``n``: how often each word and each run of six bytes occurs.

    Rows of runs have the word ``''``, rows of words the gram -1; the end of a text is the word
    ``'\\\\n'``. Tasks count their own texts first.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = ((w, b" ".join(w) + END) for batch in batches for w in (tokens(t.as_py()) for t in batch.column(0)))
        for chunk in _chunks(texts):
            words = Counter(w for row, _ in chunk for w in row)
            words[END] = len(chunk)
            runs, n = np.unique(grams([t for _, t in chunk]), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([w.decode() for w in words], pa.string()), pa.array(np.full(len(words), -1)),
                 pa.array(list(words.values()), pa.int64())], ["word", "gram", "n"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([""] * len(runs), pa.string()), pa.array(runs.astype(np.int64)), pa.array(n)],
                ["word", "gram", "n"])

    return (docs.select(text_col).mapInArrow(count, "word string, gram long, n long")
            .groupBy("word", "gram").agg(F.sum("n").alias("n")))


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows of ``counts`` with at least ``n`` = 2**k, for the least k that leaves at most ``most``."""
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("k")).count().collect()
    left, least = 0, 64
    for k, rows in sorted(map(tuple, sizes), reverse=True):
        left += rows
        if left > most:
            break
        least = k
    return counts.where(F.log2("n") >= least)


class Lookup:
    """Finds numbers in a fixed set: the set is sorted by a mixing product, whose top bits lead to
    the place where a search starts."""

    MIX = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, keys: np.ndarray):
        mixed = keys * self.MIX
        self.order = np.argsort(mixed)
        self.mixed = np.append(mixed[self.order], [np.uint64(0)])
        self.shift = np.uint64(64 - max(4, len(keys).bit_length() + 1))
        heads = (self.mixed[:-1] >> self.shift).astype(np.int64)
        self.first = np.searchsorted(heads, np.arange((1 << 64 - int(self.shift)) + 1)).astype(np.int32)
        self.longest = int(np.bincount(heads).max()) if len(keys) else 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key in sorted order, or -1."""
        mixed = keys * self.MIX
        at = self.first[(mixed >> self.shift).astype(np.int64)]
        found = np.where(self.mixed[at] == mixed, at, -1) if self.longest else np.full(len(keys), -1)
        found[found == len(self.order)] = -1
        open_ = np.flatnonzero(found < 0)
        for step in range(1, self.longest):
            place = np.minimum(at[open_] + step, len(self.order))
            hit = (self.mixed[place] == mixed[open_]) & (place < len(self.order))
            found[open_[hit]] = place[hit]
            open_ = open_[~hit]
        return found


@dataclass
class _Level:
    """Contexts of one length: what follows them, and what an escape from them leaves below."""

    runs: Lookup  # context and next byte
    count: np.ndarray  # log10 of the run's count less a half
    share: np.ndarray  # log10 of its share in the context, nothing excluded
    contexts: Lookup
    escape: np.ndarray  # log10 of the escape's share, nothing excluded
    below: np.ndarray  # log10 of the total in the next shorter context, without the bytes seen here
    below_escape: np.ndarray  # log10 of the escape's share there


class PartialMatchModel:
    """The trie as lookup tables, one for each context length. ``counts`` has, by context length,
    the runs of one byte more and their counts."""

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]]):
        self.levels: list[_Level] = []
        previous = None
        with np.errstate(divide="ignore", invalid="ignore"):
            for length, (runs, n) in enumerate(counts):
                if not len(runs):
                    break  # longer contexts have none either
                order = np.argsort(runs)
                runs, n = runs[order], n[order].astype(float)
                contexts, of, kinds = np.unique(runs >> np.uint64(8), return_inverse=True, return_counts=True)
                total = np.bincount(of, n, len(contexts))
                below = below_new = np.zeros(len(contexts))
                if previous:
                    # The same bytes in the next shorter context, which has seen them all.
                    short, short_n, short_contexts, short_total, short_kinds = previous
                    same = short_n[np.searchsorted(short, runs & np.uint64((1 << 8 * length) - 1))]
                    parent = np.searchsorted(short_contexts, contexts & np.uint64((1 << 8 * (length - 1)) - 1))
                    below_new = (short_kinds[parent] - kinds).astype(float)
                    below = short_total[parent] - np.bincount(of, same, len(contexts))
                find, find_context = Lookup(runs), Lookup(contexts)
                self.levels.append(_Level(
                    find, np.log10(n - 0.5)[find.order].astype(np.float32),
                    (np.log10(n - 0.5) - np.log10(total)[of])[find.order].astype(np.float32), find_context,
                    (np.log10(kinds / 2) - np.log10(total))[find_context.order].astype(np.float32),
                    np.log10(below)[find_context.order].astype(np.float32),
                    np.where(below_new > 0, np.log10(below_new / 2) - np.log10(below), 0)[find_context.order]
                    .astype(np.float32)))
                previous = runs, n, contexts, total, kinds
        self.unseen = -math.log10(256 - len(counts[0][0])) if len(counts[0][0]) < 256 else 0.0

    def log_shares(self, codes: np.ndarray) -> np.ndarray:
        """log10 of the probability of each byte, given the bytes before it (see :func:`grams`)."""
        out = np.zeros(len(codes), np.float32)
        open_ = np.arange(len(codes))
        total = np.full(len(codes), np.nan, np.float32)  # where a longer context has excluded bytes
        escape = np.zeros(len(codes), np.float32)
        for length in range(len(self.levels) - 1, -1, -1):
            level = self.levels[length]
            run = codes[open_] & np.uint64((1 << 8 * (length + 1)) - 1)
            at = level.runs.find(run)
            seen = at >= 0
            hit, place = open_[seen], at[seen]
            out[hit] += np.where(np.isnan(total[seen]), level.share[place], level.count[place] - total[seen])
            open_, run, total, escape = open_[~seen], run[~seen], total[~seen], escape[~seen]
            at = level.contexts.find(run >> np.uint64(8))
            known = at >= 0
            out[open_] += np.where(np.isnan(total), np.where(known, level.escape[at], 0), escape)
            total = np.where(known, level.below[at], np.nan).astype(np.float32)
            escape = np.where(known, level.below_escape[at], 0).astype(np.float32)
        out[open_] += self.unseen
        return out


def trie_nodes(counts: DataFrame) -> DataFrame:
    """``length``, ``run``, ``n``: every context in ``counts`` (see :func:`count_corpus`) with the byte
    after it, and how often it occurs."""
    suffixes = F.array(*[F.struct(F.lit(k).alias("length"), F.col("gram").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("run"))
                         for k in range(ORDER + 1)])
    return written(counts.where(F.col("gram") >= 0).select("n", F.explode(suffixes).alias("node"))
                   .groupBy("node.length", "node.run").agg(F.sum("n").alias("n")), "trie_nodes")


def frequent_shares(nodes: DataFrame, most: int = HEAD_RUNS) -> tuple[Lookup, np.ndarray]:
    """The most frequent runs of full length, and log10 of the share of each in its context."""
    runs = nodes.where(F.col("length") == ORDER).select("run", "n", F.shiftright("run", 8).alias("context"))
    totals = runs.groupBy("context").agg(F.sum("n").alias("total"))
    table = (most_frequent(runs, most).join(totals, "context")
             .select("run", (F.log10(F.col("n") - 0.5) - F.log10("total")).cast("float").alias("share")).toArrow())
    find = Lookup(table.column("run").to_numpy().astype(np.uint64))
    return find, table.column("share").to_numpy()[find.order]


def run_shares(runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``gram`` and ``share`` (log10 of the probability of its last byte) of the distinct ``runs``, by
    all ``nodes`` of the trie."""
    ship_package(runs.sparkSession)

    def levels(table: pa.Table, lengths: range) -> list[tuple[np.ndarray, np.ndarray]]:
        length, run, n = (table.column(c).to_numpy() for c in ("length", "run", "n"))
        return [(run[length == k].astype(np.uint64), n[length == k]) for k in lengths]

    short = levels(nodes.where(F.col("length") <= SHARED_ORDER).toArrow(), range(SHARED_ORDER + 1))
    shared = runs.sparkSession.sparkContext.broadcast(short)
    parts = nodes.count() // PART_NODES + 1

    def part(run: str) -> Column:
        return F.pmod(F.xxhash64(F.shiftright(run, 8).bitwiseAND((1 << 8 * (SHARED_ORDER + 1)) - 1)), F.lit(parts)).alias("part")

    def score(asked: pa.Table, held: pa.Table) -> pa.Table:
        grams = asked.column("gram").to_numpy()
        if not len(grams):
            return pa.table({"gram": pa.array([], pa.int64()), "share": pa.array([], pa.float32())})
        model = PartialMatchModel(shared.value + levels(held, range(SHARED_ORDER + 1, ORDER + 1)))
        return pa.table({"gram": grams, "share": model.log_shares(grams.astype(np.uint64))})

    longer = nodes.where(F.col("length") > SHARED_ORDER).select("length", "run", "n", part("run"))
    return (runs.select("gram", part("gram")).groupBy("part").cogroup(longer.groupBy("part"))
            .applyInArrow(score, "gram long, share float"))


def score_texts(docs: DataFrame, shares: tuple[Lookup, np.ndarray], words: dict[str, int] | None = None,
                text_col: str = "text") -> DataFrame:
    """``docs`` with ``lm``: ``score`` (the sum of the ``shares`` of the runs in the normalised text, its
    end included), the ``rare_runs`` that have none there, ``n_tokens`` (words and the end), ``counts``
    of the tokens in ``words`` and the ``rare`` tokens that aren't there.

    Null and empty texts are scored as an end alone. Other columns and repeated rows pass through, a
    column named ``lm`` is replaced, and an empty table stays empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast((shares, {w.encode(): n for w, n in (words or {}).items()}))
    rest = [c for c in docs.columns if c != "lm"]
    kind = "struct<score: double, rare_runs: array<bigint>, n_tokens: bigint, counts: array<bigint>, rare: array<string>>"
    rows, at = docs.select(*rest, F.lit(None).cast(kind).alias("lm")), rest.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (find, share), frequent = shared.value
        for batch in batches:
            texts = ((w, b" ".join(w) + END) for w in (tokens(t.as_py()) for t in batch.column(at)))
            start = 0
            for chunk in _chunks(texts):
                starts = np.cumsum([0, *(len(t) for _, t in chunk[:-1])])
                runs = grams([t for _, t in chunk])
                place = find.find(runs)
                known = np.zeros(len(runs))
                known[place >= 0] = share[place[place >= 0]]
                scores = np.add.reduceat(known, starts)
                far = np.flatnonzero(place < 0)
                rare_runs = np.split(runs[far].astype(np.int64), np.searchsorted(far, starts[1:]))
                found = []
                for value, others, (row, _) in zip(scores.tolist(), rare_runs, chunk):
                    row.append(END)
                    counts = [*map(frequent.get, row)]
                    rare = [w.decode() for w, n in zip(row, counts) if n is None]
                    found.append({"score": value, "rare_runs": others, "n_tokens": len(row), "rare": rare,
                                  "counts": [n for n in counts if n is not None]})
                part = batch.slice(start, len(chunk))
                yield part.set_column(len(rest), "lm", pa.array(found, batch.schema.types[-1]))
                start += len(chunk)

    return rows.mapInArrow(score, rows.schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: about one in five, by its id; null ids never."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 1


def compared_scores(docs: DataFrame, head_runs: int = HEAD_RUNS) -> DataFrame:
    """Model scores of all documents beside those of single-word counts, both learnt from the
    documents that aren't held out.

    The scores of up to ``head_runs`` frequent runs are broadcast and the others joined; the result is
    the same. ``base_score`` adds log10((c + 0.5) / (N + 0.5 (V + 1))) for every token: its count c among the N
    training tokens of V kinds.
    """
    docs = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    counts = written(count_corpus(docs.where(~F.col("held_out"))), "corpus_counts")
    words = counts.where(F.col("gram") < 0).select("word", "n")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("kinds")).first()
    frequent = {r["word"]: r["n"] for r in most_frequent(words, HEAD_WORDS).collect()}
    nodes = trie_nodes(counts)
    scored = written(score_texts(docs, frequent_shares(nodes, head_runs), frequent).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "lm.n_tokens", "lm.score", "lm.rare_runs",
        F.size("lm.counts").alias("known"), F.aggregate("lm.counts", F.lit(0.0), lambda s, n: s + F.log10(n + 0.5)).alias("logs"),
        "lm.rare"), "model_scores")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(words, "word", "left").groupBy("row")
            .agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs")))
    runs = scored.select("row", F.explode("rare_runs").alias("gram"))
    rare_runs = (runs.join(run_shares(runs.select("gram").distinct(), nodes), "gram")
                 .groupBy("row").agg(F.sum(F.col("share").cast("double")).alias("rare_score")))
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, "row", "left").join(rare_runs, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(size["n"]).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * math.log10(size["n"] + 0.5 * (size["kinds"] + 1))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and baseline score of every document."""
    return compared_scores(read_table(spark, data_dir, "documents"))
