"""Document quality scoring with boosted trees trained on text statistics.

The model is trained on a bounded sample of labelled documents. Scoring reads each text in full and
needs no shuffle; the model (about 20 KB) is serialized with the tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillproof.llm.batches import iter_slices
from tillproof.llm.boosting import Booster, Forest
from tillproof.llm.columns import deterministic_uniform
from tillproof.llm.text_statistics import STATISTICS, text_statistics
from tillproof.sources.scratch import materialize

MAX_EXAMPLES = 50_000


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    booster: Booster | None = None,
    seed: int = 0,
) -> Forest:
    """Train a model on the ``text`` of ``docs`` and their binary ``labels``, joined on ``doc_id``.

    At most ``max_examples`` documents are used, sampled by a hash of their ids. Labels that are
    null, out of range or have no matching document are ignored. Labels are averaged per id, and
    duplicate document rows count once. With no training examples, every text scores 0.5.
    """
    valid_labels = labels.filter(F.col(label_col).between(0, 1) & F.isnotnull("doc_id"))
    targets = materialize(
        valid_labels.groupBy("doc_id").agg(F.avg(label_col).alias("target")), "labels"
    )
    sample_key = deterministic_uniform(seed, "doc_id")
    # Downsample first so that the limit collects a bounded number of rows across all tasks.
    candidates = targets.filter(sample_key * targets.count() < 2 * max_examples)
    sampled_targets = candidates.orderBy(sample_key).limit(max_examples)
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_targets), "doc_id")
        .select("doc_id", "target", extract_features("text").alias("statistics"))
        .distinct()
        .orderBy(deterministic_uniform(seed, "doc_id", "statistics"))
        .limit(max_examples)
        .toArrow()
    )
    features = np.reshape(
        examples["statistics"].combine_chunks().flatten(), (-1, len(STATISTICS))
    )
    return (booster or Booster()).fit(features, examples["target"].to_numpy())


def extract_features(text: Column | str) -> Column:
    """Return a text's ``STATISTICS`` as a feature array."""

    @F.arrow_udf("array<double>")
    def compute_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_slices(batches):
            yield pa.array(
                list(text_statistics(texts.to_pylist())), pa.list_(pa.float64())
            )

    return compute_statistics(text)


def score(text: Column | str, model: Forest) -> Column:
    """Return the predicted probability of label 1, based only on the text.

    A null text is scored as an empty string, duplicate texts get the same score, and an empty table
    yields no rows.
    """

    @F.arrow_udf("double")
    def predict_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_slices(batches):
            yield pa.array(model.predict(text_statistics(texts.to_pylist())))

    return predict_quality(text)
