"""Benchmark decontamination: find passages of test items in training texts and remove them.

The normalised words of the test items form one suffix automaton. Each text is streamed through it
word by word, which gives the length of the longest item passage that ends at every word; wherever
it reaches a window, the window's words are marked, and marked spans are cut out of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from textlake.llm.common import read_table, written
from textlake.session import ship_package

WINDOW_WORDS = 10
#: Item words in one automaton; more items are searched for in further passes over the texts.
BLOCK_WORDS = 500_000
#: Share of a text's words above which the whole text goes, not only the marked spans.
MAX_COVERAGE = 0.8

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Lower-cases A-Z and blanks every ASCII sign that is no part of a word.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def split_words(text: str | None) -> list[bytes]:
    """Lower-case words of letters, digits and non-ASCII characters; null has none."""
    return (text or "").encode().translate(_PLAIN).split()


class ItemAutomaton:
    """A suffix automaton of many items' words that knows which items' windows end in a state.

    A window is ``window`` consecutive words of an item; an item with fewer words is one window.
    """

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int = WINDOW_WORDS):
        self.number: dict[bytes, int] = {}
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, [self.number.setdefault(w, len(self.number)) for w in words])
                 for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: By state: window length to the items that have a window of that length there.
        self.ends: dict[int, dict[int, set]] = {}
        for name, words in items:
            size, state = min(window, len(words)), 0
            for i, word in enumerate(words):
                state = self.step[state][word]
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                if i + 1 >= size:
                    self.ends.setdefault(state, {}).setdefault(size, set()).add(name)
        #: By state: the shortest match that holds a window.
        self.need = [1 << 60] * len(self.step)
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__):
            self.need[state] = min([self.need[self.link[state]], *self.ends.get(state, ())])

    def _extend(self, last: int, word: int) -> int:
        known = self.step[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._clone(last, word, known)
        new = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.step[last][word]
            exact = self.length[known] == self.length[last] + 1
            self.link[new] = known if exact else self._clone(last, word, known)
        return new

    def _clone(self, last: int, word: int, known: int) -> int:
        copy = self._state(dict(self.step[known]), self.length[last] + 1, self.link[known])
        self.link[known] = copy
        while last >= 0 and self.step[last].get(word) == known:
            self.step[last][word] = copy
            last = self.link[last]
        return copy

    def _state(self, step: dict[int, int], length: int, link: int) -> int:
        self.step.append(step)
        self.length.append(length)
        self.link.append(link)
        return len(self.step) - 1

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Spans of words inside any window (start, end), merged and in order; the items found."""
        spans: list[tuple[int, int]] = []
        items: set = set()
        step, link, length, need = self.step, self.link, self.length, self.need
        state = matched = 0
        for i, word in enumerate(map(self.number.get, words)):
            if word is None:
                state = matched = 0
                continue
            after = step[state].get(word)
            if after is None:
                while after is None:  # the root has a step for every known word
                    state = link[state]
                    after = step[state].get(word)
                matched = length[state]
            state = after
            matched += 1
            if matched >= need[state]:
                widest, suffix = 0, state
                while suffix > 0:
                    for size, names in self.ends.get(suffix, {}).items():
                        if size <= matched:
                            widest = max(widest, size)
                            items |= names
                    suffix = link[suffix]
                start = i + 1 - widest
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i + 1))
        return spans, items


def cut_spans(text: str, spans: list[tuple[int, int]], n_words: int, max_coverage: float) -> str:
    """``text`` without the spans of words, or nothing if they hold too much of it."""
    if sum(end - start for start, end in spans) > max_coverage * n_words:
        return ""
    places = [m.span() for m in _WORD.finditer(re.sub("[A-Z]", "a", text))]
    out, at = [], 0
    for start, end in spans:
        out.append(text[at:places[start][0]])
        at = places[end - 1][1]
    return "".join([*out, text[at:]])


def _blocks(items: DataFrame, block_words: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The items in blocks of bounded size, so that the driver never holds all of them."""
    block, size = [], 0
    for row in items.toLocalIterator():
        words = split_words(row[1])
        if block and size + len(words) > block_words:
            yield block
            block, size = [], 0
        block.append((row[0], words))
        size += len(words)
    yield block


def remove_benchmark_text(docs: DataFrame, items: DataFrame, text_col: str = "text",
                          item_id_col: str = "item_id", item_text_col: str = "text",
                          window: int = WINDOW_WORDS, max_coverage: float = MAX_COVERAGE,
                          block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with the passages of ``items`` cut out of ``text_col``, and what was found.

    Added: ``match.n_words``, ``match.spans`` (word offsets ``start``, ``end``) and
    ``match.item_ids`` (sorted strings). A text of which more than ``max_coverage`` is marked
    becomes empty; a text without a match stays as it is, null included. Items without words match
    nothing; an item with a null id marks words but isn't listed. Repeated rows and other columns
    pass through, a column named ``match`` is replaced, and an empty table stays empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    match = StructType([StructField("n_words", LongType()), StructField("spans", ArrayType(StructType([
        StructField("start", LongType()), StructField("end", LongType())]))),
        StructField("item_ids", ArrayType(StringType()))])
    rest = [c for c in docs.columns if c != "match"]
    at = rest.index(text_col)
    found = docs.select(*rest, F.lit(None).cast(match).alias("match"))
    for i, block in enumerate(_blocks(items.select(F.col(item_id_col).cast("string"), item_text_col), block_words)):
        shared = spark.sparkContext.broadcast(ItemAutomaton(block, window))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            automaton = shared.value
            for batch in batches:
                out = []
                for text, old in zip(batch.column(at), batch.column(len(rest)).to_pylist()):
                    words = split_words(text.as_py())
                    spans, names = automaton.search(words)
                    spans += [(s["start"], s["end"]) for s in old["spans"]] if old else []
                    names = names.union(old["item_ids"] if old else ()) - {None}
                    out.append({"n_words": len(words), "item_ids": sorted(names),
                                "spans": [{"start": s, "end": e} for s, e in merged(spans)]})
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(out, batch.schema.types[-1])],
                                                 batch.schema.names)

        found = (written(found, "item_matches") if i else found).mapInArrow(search, found.schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [cut_spans(t, [(s["start"], s["end"]) for s in m["spans"]], m["n_words"], max_coverage)
                     if m["spans"] else t
                     for t, m in zip(batch.column(at).to_pylist(), batch.column(len(rest)).to_pylist())]
            yield batch.set_column(at, text_col, pa.array(texts, batch.schema.types[at]))

    return found.mapInArrow(cut, found.schema)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            start, end = out[-1][0], max(end, out.pop()[1])
        out.append((start, end))
    return out


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words inside benchmark passages and a digest of the items they come from."""
    found = remove_benchmark_text(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                                  read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("match.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", F.col("match.n_words").alias("n_words"), hit.alias("n_hit"),
        F.size("match.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("match.item_ids", ","), 256).alias("items_sha256"),
        (F.size("match.spans") > 0).alias("contaminated"))
