"""Text statistics against plain Python, and boilerplate across the documents of a host."""

import random
import re

from pyspark.sql import functions as F

from textlake.llm import quality_rules as q


def _brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {j for found in places.values() if len(found) > 1 for i in found for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_statistics(spark):
    random.seed(4)
    texts = [None, "", " \n\t"] + ["".join(random.choices(["a ", "b ", "é#", "\n", "\x0b", "c d "], k=random.randint(1, 60)))
                                   for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in q.text_statistics(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _brute(r.text)


def test_boilerplate_goes_and_copies_stay(spark):
    def text(n):
        return "\n".join(" ".join(f"w{chr(97 + (n * 7 + i * k) % 26)}{chr(97 + n % 26)}{chr(97 + i)}" for i in range(12))
                         for k in (1, 2, 3))
    banner = "All rights reserved by the owners of this site"
    rows = [(n, f"{banner}\n{text(n)}", "host") for n in range(26)]
    rows += [(100 + n, text(30), "copies") for n in range(40)]  # one document, forty times
    rows += [(200, None, None), (201, f"{banner}\n{banner} one two", "host"), (None, text(5), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in q.apply_rules(docs).collect()}
    assert set(kept) == {*range(26), *range(100, 140), None}
    assert kept[3] == text(3) and kept[100] == text(30)
    assert q.judge_documents(docs.where(F.lit(False))).count() == 0


def test_every_line_of_a_template_goes(spark):
    template = ["Home news sport weather", "All rights reserved", "Sign up for our letter", "Contact the editors", "Most read today"]
    letters = "abcdefghijklmnopqrstuvwxyz"
    own = [" ".join(f"{letters[n % 26]}{letters[n // 26]}{x}" for x in letters) for n in range(40)]
    docs = spark.createDataFrame([(n, "\n".join([*template, text]), "host") for n, text in enumerate(own)],
                                 "doc_id long, text string, source string")
    limits = {"line_documents": 30, "line_share": 0.9}  # only a count of all forty documents is over them
    assert {r.doc_id: r.text for r in q.apply_rules(docs, **limits).collect()} == dict(enumerate(own))
