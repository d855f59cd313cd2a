"""MLlib models over text features.

The TF-IDF classifier is one ``PipelineModel``: a SQL stage that tokenizes, a
``CountVectorizerModel`` built from the fitted term table (columns in ``term_id`` order), an
``ElementwiseProduct`` by the idf vector, an L2 ``Normalizer`` and a logistic regression. The
features therefore equal the long-form TF-IDF weights, all stages run on the JVM, and the saved
pipeline carries its own vocabulary and idf, so a later job can score raw text without
refitting. The term table is capped at ``max_features`` rows, which bounds what passes through
the driver when the pipeline is built.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    SQLTransformer,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Same terms as textlake.functions.text.tokenize_terms (pieces of two or more characters between
# runs of TERM_SEPARATOR), written as a Spark SQL statement.
_TERMS_SQL = ("SELECT *, coalesce(filter(split(lower({text}), '[^\\\\p{{L}}\\\\p{{N}}_]+'), "
              "t -> length(t) >= 2), array()) AS _terms FROM __THIS__")


def tfidf_features(terms: DataFrame, text: str = "text", out: str = "features") -> PipelineModel:
    """A fitted feature pipeline from a term table ``term, term_id, idf``."""
    rows = terms.select("term", "term_id", "idf").orderBy("term_id").collect()
    vocab = [r["term"] for r in rows]
    idf = Vectors.dense([float(r["idf"]) for r in rows])
    stages = [
        SQLTransformer(statement=_TERMS_SQL.format(text=text)),
        CountVectorizerModel.from_vocabulary(vocab, inputCol="_terms", outputCol="_tf"),
        ElementwiseProduct(scalingVec=idf, inputCol="_tf", outputCol="_tfidf"),
        Normalizer(p=2.0, inputCol="_tfidf", outputCol=out),
    ]
    return PipelineModel(stages)


def fit_tfidf_classifier(train: DataFrame, terms: DataFrame, text: str = "text",
                         label: str = "label", max_iter: int = 10) -> PipelineModel:
    """TF-IDF features and a logistic classifier with sigmoid output and cross-entropy loss."""
    features = tfidf_features(terms, text)
    lr = LogisticRegression(featuresCol="features", labelCol="_y", probabilityCol="_prob",
                            rawPredictionCol="_raw", predictionCol="_pred", maxIter=max_iter)
    labelled = train.withColumn("_y", F.col(label).cast("double"))
    model = Pipeline(stages=[features, lr]).fit(labelled)
    return PipelineModel(features.stages + [model.stages[-1]])


def class1_probability(model: PipelineModel, df: DataFrame, name: str = "score") -> DataFrame:
    """``df`` with the model's probability of class 1; the model's own columns are dropped."""
    scored = model.transform(df)
    prob = vector_to_array(F.col("_prob"))[1]
    return scored.withColumn(name, prob).drop(*[c for c in scored.columns
                                                if c.startswith("_") or c == "features"])


def fit_dense_classifier(train: DataFrame, features: str = "features", label: str = "label",
                         size: int = 50, max_iter: int = 10, seed: int = 42):
    """A perceptron with three hidden layers of ``size`` sigmoid units on an array feature."""
    dim = len(train.select(features).first()[0])
    mlp = MultilayerPerceptronClassifier(featuresCol="_x", labelCol="_y", probabilityCol="_prob",
                                         rawPredictionCol="_raw", predictionCol="_pred",
                                         layers=[dim, size, size, size, 2], maxIter=max_iter,
                                         seed=seed)
    prepared = train.select(array_to_vector(F.col(features)).alias("_x"),
                            F.col(label).cast("double").alias("_y"))
    return mlp.fit(prepared)


def dense_probability(model, df: DataFrame, features: str = "features",
                      name: str = "score") -> DataFrame:
    scored = model.transform(df.withColumn("_x", array_to_vector(F.col(features))))
    return scored.withColumn(name, vector_to_array(F.col("_prob"))[1]).drop(
        "_x", "_prob", "_raw", "_pred")
