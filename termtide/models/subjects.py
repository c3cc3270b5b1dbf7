"""Predict a document's subject from its terms using complement naive Bayes (Rennie et al., 2003).

The model is a table keyed by term, so it grows with the vocabulary and has no feature-hashing collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtide.operators.joins import get_broadcast_threshold, join_skewed
from termtide.operators.scoring import explode_terms
from termtide.session import get_parallelism
from termtide.sources.scratch import ScratchFolder, materialize

# A labelled document is held out if the SHA-256 of its key starts with one of these digits.
TEST_DIGITS = ("0", "1", "2", "3")

# Sentinel term that never occurs in a text. Its model row lists the subjects by descending frequency.
_HEADER = ""
_MODEL = "term STRING, weights ARRAY<BIGINT>, subjects ARRAY<STRING>"
# Weights are fixed-point integers in this unit, so sums do not depend on aggregation order.
_UNIT = 1e-6
# Maximum number of terms to broadcast. The rest are too rare to save much shuffle traffic.
_COMMON_TERMS = 100_000


def with_train_test_split(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``subject`` and ``role`` (train, test or unlabelled). Documents with conflicting labels are unlabelled."""
    doc_labels = labels.groupBy("doc_key").agg(
        F.min("subject").alias("subject"), F.max("subject").alias("other")
    )
    is_test = F.left(F.sha2("doc_key", 256), F.lit(1)).isin(*TEST_DIGITS)
    role = (
        F.when(F.col("subject").isNull(), "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
    )
    return documents.join(
        doc_labels.filter("subject = other").drop("other"), "doc_key", "left"
    ).withColumn("role", role)


def fit_subjects(documents: DataFrame, labels: DataFrame, output: str) -> DataFrame:
    """Train the classifier and return each document's ``role``, ``subject`` and ``predicted`` subject.

    The model is written to ``<output>/model`` and its test accuracy to ``<output>/accuracy``.
    If there are no training documents, every prediction is null.
    """
    spark = documents.sparkSession
    with ScratchFolder(spark) as scratch:
        labelled = scratch.materialize(
            with_train_test_split(documents, labels).repartition(
                get_parallelism(spark), "doc_key"
            )
        )
        _fit_complement_nb(labelled.filter("role = 'train'"), scratch).write.parquet(
            f"{output}/model"
        )
        predictions = predict_subjects(labelled, output)
        predictions = materialize(
            predictions.select("doc_key", "role", "subject", "predicted")
        )

    accuracy = F.avg((F.col("predicted") == F.col("subject")).cast("int")).alias(
        "accuracy"
    )
    predictions.filter("role = 'test'").agg(
        F.count("*").alias("n_test"), accuracy
    ).write.json(f"{output}/accuracy")
    return predictions


def predict_subjects(texts: DataFrame, output: str) -> DataFrame:
    """Add the ``predicted`` subject using the model saved under ``output``. ``doc_key`` must be unique.

    Texts with no in-vocabulary terms fall back to the most frequent subject.
    """
    model = texts.sparkSession.read.schema(_MODEL).parquet(f"{output}/model")
    (subjects,) = model.filter(F.col("term") == _HEADER).select("subjects").first()
    if not subjects:
        return texts.withColumn("predicted", F.lit(None).cast("string"))
    scores = _score_subjects(
        texts.select("doc_key", "text"), model.drop("subjects").dropna(), len(subjects)
    )
    argmax = F.array_position("weights", F.array_max("weights")) - 1
    predictions = scores.select("doc_key", argmax.cast("int").alias("predicted"))
    predicted_subject = F.get(F.lit(subjects), F.coalesce("predicted", F.lit(0)))
    return texts.join(predictions, "doc_key", "left").withColumn(
        "predicted", predicted_subject
    )


def _score_subjects(texts: DataFrame, model: DataFrame, n_subjects: int) -> DataFrame:
    """Sum the term ``weights`` for each ``doc_key`` with at least one in-vocabulary term.

    The most frequent terms, which have the lowest weights, are broadcast and summed map-side. Only the remaining
    terms are shuffled to join with the rest of the model.
    """
    weight_sums = F.array(
        *(F.sum(F.col("weights")[i]) for i in range(n_subjects))
    ).alias("weights")
    max_terms = min(
        _COMMON_TERMS,
        max(0, get_broadcast_threshold(texts.sparkSession)) // (8 * (n_subjects + 4)),
    )
    common_terms = model.orderBy(F.array_min("weights"), "term").limit(max_terms)
    joined = explode_terms(texts).join(F.broadcast(common_terms), "term", "left")
    unmatched_term = F.when(F.col("weights").isNull(), F.col("term"))
    partial_sums = materialize(
        joined.withColumn("term", unmatched_term)
        .groupBy("doc_key", "term")
        .agg(weight_sums)
    )

    rare_weights = join_skewed(
        partial_sums.filter("term IS NOT NULL").drop("weights"),
        model,
        ["term"],
        ["doc_key"],
    )
    return (
        partial_sums.filter("term IS NULL")
        .unionByName(rare_weights)
        .groupBy("doc_key")
        .agg(weight_sums)
    )


def _fit_complement_nb(train_docs: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Fit the model, weighting each (term, subject) by the term's negative log probability in all other subjects."""
    class_sizes = (
        train_docs.groupBy("subject").count().orderBy(F.desc("count"), "subject")
    )
    subjects = [subject for subject, _ in class_sizes.collect()]
    header = train_docs.sparkSession.createDataFrame(
        [(_HEADER, None, subjects)], _MODEL
    ).coalesce(1)
    if not subjects:
        return header

    complement = F.array(
        *(F.count_if(F.col("subject") != subject) for subject in subjects)
    ).alias("others")
    counts = scratch.materialize(
        explode_terms(train_docs.select("subject", "text"))
        .groupBy("term")
        .agg(complement)
    )
    totals = counts.agg(
        *(F.sum(F.col("others")[i] + 1) for i in range(len(subjects)))
    ).first()

    def compute_weight(count: Column, total: Column) -> Column:
        return F.round(F.log(total / (count + 1)) / _UNIT).cast("long")

    weights = counts.select(
        "term",
        F.zip_with("others", F.lit(list(totals)), compute_weight).alias("weights"),
    )
    return weights.unionByName(header, allowMissingColumns=True)
