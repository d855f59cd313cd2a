"""Feature jobs: word vocabularies, padded id sequences, TF-IDF terms and weights, and fixed
word-vector features, all fitted on the training side of the 80/20 article split.

Vocabularies count word tokens (the apostrophe stays inside words, hyphens split them) and
number them from 1 by falling frequency, ties to the earliest occurrence. TF-IDF uses its own
tokenizer: runs of two or more letters, digits or underscores of the lower-cased text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlake.functions.text import (
    clean_text,
    prepend_title,
    tokenize_terms,
    tokenize_whitespace,
    tokenize_words,
)
from textlake.operators.embeddings import coverage, flatten_last, max_pool
from textlake.operators.sequences import encode_tokens, fit_vocabulary, pad_rows
from textlake.operators.splits import stratified_split
from textlake.operators.tfidf import fit_terms, transform_tfidf, weights_by_document
from textlake.plans.pipeline import (
    CHUNKS_SQL,
    CORPUS_SQL,
    TERM_TOKEN_RE2,
    WORD_TOKEN_RE2,
    chunk_table,
    materialized_chunks,
    split_corpus,
    written_corpus,
)
from textlake.session import work_path
from textlake.sources.feeds import read_table

NUM_WORDS = 100_000
SEQUENCE_LENGTH = 500
DEV_SHARE = 0.01
DEV_SEED = 42
FLAT_POSITIONS = 50
#: Words in one sketch of :func:`approx_top_words`.
TRACKED_WORDS = 500_000


def _word_chunks(spark: SparkSession, data_dir: str, split: str | None = "train",
                 chunks: DataFrame | None = None) -> DataFrame:
    rows = chunks if chunks is not None else chunk_table(spark, data_dir)
    if split is not None:
        rows = rows.where(F.col("split") == split)
    return rows.select("doc_id", "chunk_id", "split", "label",
                       tokenize_words(F.col("text")).alias("tokens"))


def train_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncapped word vocabulary of the cleaned training chunks: ``token, token_id, freq``."""
    return fit_vocabulary(_word_chunks(spark, data_dir))


def holdout_oov_rate(spark: SparkSession, data_dir: str, num_words: int = NUM_WORDS) -> DataFrame:
    """Per class, holdout word tokens without an id below ``num_words`` in the training
    vocabulary. The capped vocabulary (at most ``num_words - 1`` rows) is broadcast."""
    chunks = materialized_chunks(spark, data_dir)
    vocab = fit_vocabulary(_word_chunks(spark, data_dir, chunks=chunks), num_words=num_words)
    hold = _word_chunks(spark, data_dir, "holdout", chunks)
    occ = hold.select("label", F.explode_outer("tokens").alias("token"))
    counted = occ.groupBy("label", "token").agg(F.count("token").alias("_n"))
    hit = counted.join(F.broadcast(vocab.select("token", F.lit(True).alias("_known"))),
                       "token", "left")
    agg = hit.groupBy("label").agg(
        F.sum("_n").cast("long").alias("n_tokens"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_n"))), F.lit(0)).cast("long")
        .alias("n_oov"))
    share = F.when(F.col("n_tokens") > 0, F.col("n_oov") / F.col("n_tokens")).otherwise(0.0)
    return agg.select("label", "n_tokens", "n_oov", share.alias("oov_share"))


def top_words_by_label(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent word tokens per class of the training chunks, ties by token.

    The rank filter becomes a window group limit, so each task ships at most ``k`` rows per
    class to the shuffle.
    """
    occ = _word_chunks(spark, data_dir).select("label", F.explode("tokens").alias("token"))
    freq = occ.groupBy("label", "token").agg(F.count(F.lit(1)).alias("freq"))
    w = Window.partitionBy("label").orderBy(F.col("freq").desc(), F.col("token").asc())
    return (freq.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("label", F.col("rank").cast("int"), "token", F.col("freq").cast("long")))


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 100,
                     tracked: int = TRACKED_WORDS) -> DataFrame:
    """The ``k`` most frequent white-space tokens of the training chunks with estimated counts.

    Every task keeps a frequent-items sketch of at most ``tracked`` words, and the sketches are
    merged, so memory doesn't grow with the vocabulary. Counts are exact while there are fewer
    different words than that; beyond it each is off by a few millionths of all tokens at most.
    """
    chunks = chunk_table(spark, data_dir).where(F.col("split") == "train")
    occ = chunks.select(F.explode(tokenize_whitespace(F.col("text"))).alias("token"))
    top = occ.select(F.expr(f"approx_top_k(token, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("token"), F.col("count").alias("est_count"))


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_vectors")


def vector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class, training word occurrences that have a fixed word vector, and their share."""
    return coverage(_word_chunks(spark, data_dir), _vectors(spark, data_dir), ["label"])


def embed_max_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training chunk, the element-wise maximum of its words' fixed vectors (16 floats)."""
    return max_pool(_word_chunks(spark, data_dir), _vectors(spark, data_dir),
                    ["doc_id", "chunk_id"], carry=["label"])


def embed_flatten(spark: SparkSession, data_dir: str,
                  positions: int = FLAT_POSITIONS) -> DataFrame:
    """Per training chunk, the vectors of its last ``positions`` words concatenated (800 floats)."""
    return flatten_last(_word_chunks(spark, data_dir), _vectors(spark, data_dir),
                        ["doc_id", "chunk_id"], carry=["label"], positions=positions)


def prepare_sequence_features(spark: SparkSession, data_dir: str, num_words: int = NUM_WORDS,
                              max_len: int = SEQUENCE_LENGTH) -> DataFrame:
    """Padded word-id sequences of train, dev and holdout chunks.

    Writes the cleaned chunks once, fits the uncapped vocabulary on the training chunks and
    writes it, encodes every chunk with the ids below ``num_words`` (a broadcast of at most
    ``num_words - 1`` rows), pads to the last ``max_len`` ids, sets a 1% stratified dev share of
    the training chunks aside and writes the sequence table, which is returned as written.
    """
    return sequence_table(spark, materialized_chunks(spark, data_dir), num_words, max_len)


def clean_units(spark: SparkSession, data_dir: str, chunk_words: int | None) -> DataFrame:
    """Cleaned training and holdout units: ``chunk_words``-word chunks, or whole articles
    (``chunk_id`` 0, blank and null texts left out) when ``chunk_words`` is None. Written once
    and read back."""
    if chunk_words is not None:
        return materialized_chunks(spark, data_dir, n=chunk_words)
    docs = split_corpus(spark, data_dir).select(
        "doc_id", F.lit(0).alias("chunk_id"), "split", "label",
        clean_text(F.col("text")).alias("text"))
    path = work_path(spark, "clean_articles")
    docs.where(F.size(tokenize_whitespace(F.col("text"))) > 0).write.mode("error") \
        .partitionBy("split").parquet(path)
    return spark.read.parquet(path).select("doc_id", "chunk_id", "split", "label", "text")


def encode_chunks(chunks: DataFrame, vocab: DataFrame, num_words: int, max_len: int | None,
                  carry: tuple[str, ...] = ("split", "label")) -> DataFrame:
    """Cleaned chunks ``doc_id, chunk_id, text`` as padded id rows under a fitted vocabulary."""
    words = chunks.select("doc_id", "chunk_id", *carry, tokenize_words(F.col("text")).alias("tokens"))
    return pad_rows(encode_tokens(words, vocab, ["doc_id", "chunk_id"], carry=carry,
                                  num_words=num_words, broadcast_vocab=True), max_len)


def sequence_table(spark: SparkSession, units: DataFrame, num_words: int = NUM_WORDS,
                   max_len: int | None = SEQUENCE_LENGTH, folder: str | None = None) -> DataFrame:
    """Fit the vocabulary on the training units, encode and pad all units, tag a 1% stratified
    dev share of the training units, and write the sequence table (``max_len=None`` pads to the
    longest encoded row). ``folder`` gets both tables, ``vocabulary`` and ``sequences``."""
    folder = folder or work_path(spark, "sequence_features")
    vocab_path = f"{folder}/vocabulary"
    fit_vocabulary(_word_chunks(spark, "", "train", units)).write.mode("error").parquet(vocab_path)
    padded = encode_chunks(units, spark.read.parquet(vocab_path), num_words, max_len)
    dev = stratified_split(
        padded.where(F.col("split") == "train"), DEV_SHARE, DEV_SEED, ["doc_id", "chunk_id"],
        name="_dev", inside="train", outside="dev",
        keys=units.where(F.col("split") == "train").select("doc_id", "chunk_id", "label"),
        strict=False)
    tagged = dev.withColumn("split", F.col("_dev")).drop("_dev").unionByName(
        padded.where(F.col("split") != "train"))
    tagged.select("doc_id", "chunk_id", "split", "label", "ids").write.mode("error") \
        .partitionBy("split").parquet(f"{folder}/sequences")
    return read_sequences(spark, folder)


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The sequence table that :func:`sequence_table` wrote to ``folder``."""
    return spark.read.parquet(f"{folder}/sequences").select("doc_id", "chunk_id", "split", "label", "ids")


def whole_document_sequences(spark: SparkSession, data_dir: str,
                             num_words: int = NUM_WORDS) -> DataFrame:
    """Whole cleaned training articles as word-id sequences padded to the longest article.

    The padding length is the largest token count of any training article, before unknown or
    capped words are dropped; null or blank text gives all zeros.
    """
    train = F.col("split") == "train"
    tokens = F.coalesce(tokenize_words(clean_text(F.col("text"))), F.array().cast("array<string>"))
    docs = written_corpus(spark, data_dir, "doc_id", "label", tokens.alias("tokens"),
                          name="training_document_tokens", where=train)
    longest = docs.agg(F.coalesce(F.max(F.size("tokens")), F.lit(0))).first()[0]
    vocab = fit_vocabulary(docs, chunk_id=None, num_words=num_words)
    encoded = encode_tokens(docs, vocab, ["doc_id"], carry=["label"], broadcast_vocab=True)
    return pad_rows(encoded, int(longest)).select("doc_id", "label", "ids")


def _terms_of(df: DataFrame, text: str = "text") -> DataFrame:
    return df.select("doc_id", "split", "label", tokenize_terms(F.col(text)).alias("terms"))


def _fitted_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _terms_of(split_corpus(spark, data_dir)).where(F.col("split") == "train")
    return fit_terms(train)


def fit_tfidf_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10,000 most frequent terms of the training articles with ``term_id, df, idf``."""
    return _fitted_terms(spark, data_dir)


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalised TF-IDF weights of every kept term in every article."""
    docs = _terms_of(written_corpus(spark, data_dir, "doc_id", "split", "label", "text"))
    fitted = fit_terms(docs.where(F.col("split") == "train"))
    return transform_tfidf(docs, fitted)


def featurize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per article of title plus text: label, uncapped word ids padded to the longest encoded
    row, and the TF-IDF weights sorted by term; both are fitted on the training articles.

    The documents are written once to the work folder, since four steps read them (vocabulary,
    encoding, term fit and weights); the encoded rows are written too, so the padding length and
    the result come from one encoding pass.
    """
    docs = written_corpus(spark, data_dir, "doc_id", "split", "label",
                          prepend_title(F.col("title"), F.col("text")).alias("document"),
                          name="featurize_documents")
    words = docs.select("doc_id", "split", "label",
                        tokenize_words(F.col("document")).alias("tokens"))
    vocab = fit_vocabulary(words.where(F.col("split") == "train"), chunk_id=None)
    ids_path = work_path(spark, "featurize_ids")
    encode_tokens(words, vocab, ["doc_id"], carry=["label"]).write.mode("error").parquet(ids_path)
    ids = pad_rows(spark.read.parquet(ids_path))
    terms = docs.select("doc_id", "split", tokenize_terms(F.col("document")).alias("terms"))
    fitted = fit_terms(terms.where(F.col("split") == "train"))
    weights = weights_by_document(transform_tfidf(terms, fitted))
    empty = F.array().cast("array<struct<term:string,weight:double>>")
    return (ids.join(weights, "doc_id", "left")
            .select("doc_id", "label", "ids", F.coalesce("tfidf", empty).alias("tfidf")))


# Reference SQL (DuckDB dialect) for the jobs above.
_WORD = WORD_TOKEN_RE2
_TERM = TERM_TOKEN_RE2

_CHUNK_TOKENS = CHUNKS_SQL + f""",
chunk_words AS (
  SELECT doc_id, chunk_id, split, label, regexp_extract_all(text, '{_WORD}') AS t FROM chunks
),
occ AS (
  SELECT doc_id, chunk_id, split, label, unnest(t) AS token,
         unnest(generate_series(0, len(t) - 1)) AS pos
  FROM chunk_words
),
vocab AS (
  SELECT token, CAST(row_number() OVER (ORDER BY freq DESC, first) AS INTEGER) AS token_id, freq
  FROM (SELECT token, count(*) AS freq, min([doc_id, chunk_id, pos]) AS first
        FROM occ WHERE split = 'train' GROUP BY token)
)"""

TRAIN_VOCABULARY_SQL = "WITH " + _CHUNK_TOKENS + """
SELECT token, token_id, CAST(freq AS BIGINT) AS freq FROM vocab"""

HOLDOUT_OOV_RATE_SQL = "WITH " + _CHUNK_TOKENS + """
SELECT o.label, CAST(count(*) AS BIGINT) AS n_tokens,
       CAST(count(*) FILTER (WHERE v.token_id IS NULL OR v.token_id >= 100000) AS BIGINT) AS n_oov,
       count(*) FILTER (WHERE v.token_id IS NULL OR v.token_id >= 100000) / count(*) AS oov_share
FROM occ o LEFT JOIN vocab v USING (token) WHERE o.split = 'holdout' GROUP BY o.label"""

TOP_WORDS_BY_LABEL_SQL = "WITH " + _CHUNK_TOKENS + """
SELECT label, CAST(rank AS INTEGER) AS rank, token, CAST(freq AS BIGINT) AS freq FROM (
  SELECT label, token, freq, row_number() OVER (PARTITION BY label ORDER BY freq DESC, token) AS rank
  FROM (SELECT label, token, count(*) AS freq FROM occ WHERE split = 'train' GROUP BY label, token))
WHERE rank <= 20"""

VECTOR_COVERAGE_SQL = "WITH " + _CHUNK_TOKENS + """
SELECT o.label, CAST(count(*) AS BIGINT) AS n_tokens,
       CAST(count(*) FILTER (WHERE w.vector IS NOT NULL) AS BIGINT) AS n_covered,
       count(*) FILTER (WHERE w.vector IS NOT NULL) / count(*) AS share
FROM occ o LEFT JOIN word_vectors w ON w.word = o.token WHERE o.split = 'train' GROUP BY o.label"""

EMBED_MAX_POOL_SQL = "WITH " + _CHUNK_TOKENS + """,
train AS (SELECT doc_id, chunk_id, label FROM chunks WHERE split = 'train'),
vecs AS (SELECT o.doc_id, o.chunk_id, unnest(generate_series(1, 16)) AS i,
                unnest(coalesce(w.vector, [0,0,0,0,0,0,0,0,0,0,0,0,0,0,0,0]::FLOAT[])) AS v
         FROM occ o LEFT JOIN word_vectors w ON w.word = o.token WHERE o.split = 'train'),
dims AS (SELECT doc_id, chunk_id, i, max(coalesce(v, 0)) AS v FROM vecs GROUP BY ALL)
SELECT t.doc_id, t.chunk_id, t.label,
       CASE WHEN count(d.i) = 0 THEN [0,0,0,0,0,0,0,0,0,0,0,0,0,0,0,0]::FLOAT[]
            ELSE list(d.v ORDER BY d.i) END AS features
FROM train t LEFT JOIN dims d USING (doc_id, chunk_id) GROUP BY ALL"""


_SEQ_DEV = _CHUNK_TOKENS + """,
enc AS (
  SELECT c.doc_id, c.chunk_id, c.split, c.label,
         coalesce(list(v.token_id ORDER BY o.pos) FILTER (WHERE v.token_id < 100000), []) AS ids
  FROM chunks c LEFT JOIN occ o USING (doc_id, chunk_id) LEFT JOIN vocab v USING (token)
  GROUP BY ALL
),
padded AS (
  SELECT doc_id, chunk_id, split, label,
         CASE WHEN len(ids) >= 500 THEN ids[len(ids) - 499:]
              ELSE list_concat(list_transform(range(500 - len(ids)), lambda x: 0), ids) END AS ids
  FROM enc
),
cnt AS (SELECT label, count(*) AS n FROM padded WHERE split = 'train' GROUP BY label),
tot AS (SELECT sum(n) AS total, CAST(ceil(0.01 * sum(n)) AS BIGINT) AS n_out FROM cnt),
base AS (SELECT label, (n * (total - n_out)) // total AS q, (n * (total - n_out)) % total AS rem,
                total - n_out AS keep FROM cnt, tot),
quota AS (SELECT label, q + CASE WHEN row_number() OVER (ORDER BY rem DESC, label)
                               <= keep - sum(q) OVER () THEN 1 ELSE 0 END AS quota FROM base),
ranked AS (SELECT p.*, row_number() OVER (PARTITION BY p.label ORDER BY
                  md5('42:' || p.doc_id || ':' || p.chunk_id), p.doc_id, p.chunk_id) AS r
           FROM padded p WHERE p.split = 'train')"""

PREPARE_SEQUENCE_FEATURES_SQL = "WITH " + _SEQ_DEV + """
SELECT doc_id, CAST(chunk_id AS INTEGER) AS chunk_id,
       CASE WHEN r <= quota THEN 'train' ELSE 'dev' END AS split, label, ids
FROM ranked JOIN quota USING (label)
UNION ALL
SELECT doc_id, CAST(chunk_id AS INTEGER), split, label, ids
FROM padded WHERE split = 'holdout'"""

_DOC_WORDS = CORPUS_SQL + f""",
docs AS (
  SELECT doc_id, label,
         coalesce(regexp_extract_all(regexp_replace(lower(text), '[^a-zàáâãçèéêìíòóôõùú-]', ' ', 'g'),
                                     '{_WORD}'), []) AS t
  FROM split_corpus WHERE split = 'train'
),
occ AS (SELECT doc_id, unnest(t) AS token, unnest(generate_series(0, len(t) - 1)) AS pos FROM docs),
vocab AS (
  SELECT token, row_number() OVER (ORDER BY freq DESC, first) AS token_id
  FROM (SELECT token, count(*) AS freq, min([doc_id, pos]) AS first FROM occ GROUP BY token)
),
enc AS (
  SELECT d.doc_id, d.label,
         coalesce(list(v.token_id ORDER BY o.pos) FILTER (WHERE v.token_id < 100000), []) AS ids
  FROM docs d LEFT JOIN occ o USING (doc_id) LEFT JOIN vocab v USING (token) GROUP BY ALL
),
longest AS (SELECT max(len(t)) AS l FROM docs)"""

WHOLE_DOCUMENT_SEQUENCES_SQL = "WITH " + _DOC_WORDS + """
SELECT doc_id, label,
       list_concat(list_transform(range(l - len(ids)), lambda x: 0), ids) AS ids
FROM enc, longest"""

_TERMS = CORPUS_SQL + f""",
doc_terms AS (
  SELECT doc_id, split, unnest(regexp_extract_all(lower(text), '{_TERM}')) AS term
  FROM split_corpus
),
per_term AS (
  SELECT term, count(*) AS total, count(DISTINCT doc_id) AS df FROM doc_terms
  WHERE split = 'train' GROUP BY term
),
n_train AS (SELECT count(*) AS n FROM split_corpus WHERE split = 'train'),
terms AS (
  SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id,
         CAST(df AS BIGINT) AS df, ln((1 + n) / (1 + df)) + 1 AS idf
  FROM (SELECT * FROM per_term ORDER BY total DESC, term LIMIT 10000), n_train
),
tf AS (SELECT doc_id, term, count(*) AS c FROM doc_terms GROUP BY doc_id, term),
raw AS (SELECT doc_id, term, c * idf AS w FROM tf JOIN terms USING (term))"""

FIT_TFIDF_TERMS_SQL = "WITH " + _TERMS + """
SELECT term, term_id, df, idf FROM terms"""

TFIDF_WEIGHTS_SQL = "WITH " + _TERMS + """
SELECT doc_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS weight FROM raw"""


EMBED_FLATTEN_SQL = "WITH " + _CHUNK_TOKENS + """,
train AS (
  SELECT doc_id, chunk_id, label, list_concat(list_resize([]::VARCHAR[], 50), t) AS p
  FROM chunk_words WHERE split = 'train'
),
last50 AS (SELECT doc_id, chunk_id, label, p[len(p) - 49 : len(p)] AS w FROM train),
pos AS (SELECT doc_id, chunk_id, label, unnest(w) AS word, unnest(generate_series(1, 50)) AS i
        FROM last50),
vecs AS (
  SELECT p.doc_id, p.chunk_id, p.label, p.i,
         list_transform(coalesce(v.vector, [0,0,0,0,0,0,0,0,0,0,0,0,0,0,0,0]::FLOAT[]),
                        lambda x: coalesce(x, 0)::FLOAT) AS vec
  FROM pos p LEFT JOIN word_vectors v ON v.word = p.word
)
SELECT doc_id, chunk_id, label, flatten(list(vec ORDER BY i)) AS features
FROM vecs GROUP BY doc_id, chunk_id, label"""


FEATURIZE_CORPUS_SQL = "WITH " + CORPUS_SQL + f""",
fdocs AS (SELECT doc_id, split, label, title || text AS document FROM split_corpus),
words AS (
  SELECT doc_id, split, label, coalesce(regexp_extract_all(lower(document), '{_WORD}'), []) AS t
  FROM fdocs
),
wocc AS (SELECT doc_id, split, unnest(t) AS token, unnest(generate_series(0, len(t) - 1)) AS pos
         FROM words),
fvocab AS (
  SELECT token, row_number() OVER (ORDER BY freq DESC, first) AS token_id
  FROM (SELECT token, count(*) AS freq, min([doc_id, pos]) AS first FROM wocc
        WHERE split = 'train' GROUP BY token)
),
enc AS (
  SELECT w.doc_id, w.label,
         coalesce(list(v.token_id ORDER BY o.pos) FILTER (WHERE v.token_id IS NOT NULL), [])
           AS ids
  FROM words w LEFT JOIN wocc o USING (doc_id) LEFT JOIN fvocab v USING (token)
  GROUP BY w.doc_id, w.label
),
longest AS (SELECT max(len(ids)) AS l FROM enc),
fterms AS (SELECT doc_id, split, unnest(regexp_extract_all(lower(document), '{_TERM}')) AS term
           FROM fdocs),
fper AS (SELECT term, count(*) AS total, count(DISTINCT doc_id) AS df FROM fterms
         WHERE split = 'train' GROUP BY term),
fn AS (SELECT count(*) AS n FROM fdocs WHERE split = 'train'),
fkept AS (SELECT term, ln((1 + n) / (1 + df)) + 1 AS idf
          FROM (SELECT * FROM fper ORDER BY total DESC, term LIMIT 10000), fn),
ftf AS (SELECT doc_id, term, count(*) AS c FROM fterms GROUP BY doc_id, term),
fraw AS (SELECT doc_id, term, c * idf AS w FROM ftf JOIN fkept USING (term)),
fnorm AS (SELECT doc_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS weight
          FROM fraw),
fvec AS (SELECT doc_id, list({{'term': term, 'weight': weight}} ORDER BY term) AS tfidf
         FROM fnorm GROUP BY doc_id)
SELECT e.doc_id, e.label,
       list_concat(list_transform(range(l - len(e.ids)), lambda x: 0), e.ids) AS ids,
       coalesce(f.tfidf, []) AS tfidf
FROM enc e LEFT JOIN fvec f USING (doc_id), longest"""
