"""A document quality classifier that uses only text features."""

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridewatch.llm.additive_model import AdditiveModel, fit_additive_model
from stridewatch.llm.batches import limit_arrow_batch_size, releasing_memory
from stridewatch.llm.corpus import text_or_empty
from stridewatch.llm.text_features import FEATURES, extract_text_features
from stridewatch.sources.scratch import stage

MAX_TRAINING_ROWS = 100_000
MIN_SCORE = 0.3
NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the evaluation fold. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def filter_training_labels(labels: DataFrame) -> DataFrame:
    return labels.where(~is_held_out())


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Train a classifier on the ``quality`` labels (0 or 1) in ``labels``, joined on ``doc_id``.

    At most ``max_training_rows`` labelled documents are sampled by id hash, which bounds the broadcast labels
    and the training task's feature matrix. Labels with nulls or no matching document are dropped, and
    multiple labels for one document are averaged. With no usable labels, every score is 0.5.
    """
    sample_order = (F.xxhash64("doc_id"), "doc_id")
    doc_labels = labels.select("doc_id", F.col("quality").cast("double")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    sampled_labels = (
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_training_rows)
    )

    @F.arrow_udf("array<double>")
    @releasing_memory
    def featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(list(extract_text_features(texts)), pa.list_(pa.float64()))

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("doc_id")
        features = np.asarray(sample["features"].combine_chunks().flatten()).reshape(
            -1, len(FEATURES)
        )
        return pa.table(
            {
                "model": [
                    pickle.dumps(
                        vars(fit_additive_model(features, sample["label"].to_numpy()))
                    )
                ]
            }
        )

    labelled = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = stage(
        limit_arrow_batch_size(labelled).select(
            "doc_id", "label", featurize("text").alias("features")
        )
    )
    sample = examples.orderBy(*sample_order, "features").limit(max_training_rows)
    if model_rows := sample.groupBy().applyInArrow(fit, "model binary").collect():
        return AdditiveModel(**pickle.loads(model_rows[0].model))
    return fit_additive_model(np.empty((0, len(FEATURES))), np.empty(0))


def quality_score(model: AdditiveModel) -> Column:
    """Return the predicted probability that a row's full ``text`` is high quality.

    Null text is scored as an empty string. The score depends only on the text, so identical texts get the
    same score regardless of other columns, and scoring needs no shuffle.
    """

    @F.arrow_udf("double")
    @releasing_memory
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.probabilities(extract_text_features(texts)))

    return score(text_or_empty())


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows scoring at least ``min_score``, preserving duplicates and all columns."""
    return docs.where(quality_score(model) >= min_score)
