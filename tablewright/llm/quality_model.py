"""A quality classifier: a factorisation machine (Rendle, 2010) over word, structure and metadata features.

Every feature has a weight and a short vector of latent factors, and the interaction of two features is
the dot product of their vectors. The sum over all pairs is half the difference between the square of
the sum and the sum of the squares, so scoring a text is linear in its number of features.

Training is data-parallel: in each epoch, every task trains on its own partition of the examples, and
the resulting parameters are averaged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, ceil, lit, log2, pmod, signum, xxhash64
from pyspark.sql.types import NumericType

from tablewright.functions.columns import col, finite
from tablewright.llm.batches import list_array, lengths_to_offsets, with_arrow_columns
from tablewright.llm.documents import DOC_KEY, text_or_empty
from tablewright.llm.quality_features import N_FEATURES, SparseRows, featurize
from tablewright.operators.joins import join_lookup
from tablewright.operators.sampling import sample_random
from tablewright.scratch import materialize, stage

BATCH_ROWS = 32
# A task with few examples cycles through them until it has taken this many gradient steps.
MIN_STEPS = 50
LEARNING_RATE = 0.1
WEIGHT_DECAY, FACTOR_DECAY = 1e-4, 1e-2
INIT_SCALE = 0.02
# Initial value of Adagrad's accumulators. Keeps a rare word's first gradient from causing a full-size step.
INITIAL_ACCUMULATOR = 1e-3


def logits(
    parameters: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's logit, the per-entry terms and their per-row sums.

    The first row of ``parameters`` holds the linear weights, and each other row holds one latent factor.
    The features of a statistic sum to 1 in every row, so no separate intercept is needed.
    """
    terms = parameters.take(rows.indices, axis=1) * rows.values
    sums = rows.row_sums(terms)
    sum_of_squares = rows.row_sums(np.square(terms[1:]).sum(axis=0))
    return sums[0] + (np.square(sums[1:]).sum(axis=0) - sum_of_squares) / 2, terms, sums


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logit.astype(np.float64) / 2)) / 2


def loss_gradient(
    parameters: np.ndarray, rows: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active feature indices and the gradient of the mean logistic loss with respect to their parameters."""
    logit, terms, sums = logits(parameters, rows)
    lengths = np.diff(rows.offsets)
    entry_gradients = np.repeat(sums, lengths, axis=1) - terms
    entry_gradients[0] = 1
    entry_gradients *= (
        np.repeat((_sigmoid(logit) - labels) / len(labels), lengths) * rows.values
    )
    features, inverse_indices = np.unique(rows.indices, return_inverse=True)
    return features, np.array(
        [np.bincount(inverse_indices, gradient) for gradient in entry_gradients]
    )


def _train_partition(
    start: np.ndarray, seed: Sequence[int], examples: pa.Table
) -> pa.Table:
    """Run one Adagrad epoch on a partition. The training order depends only on the examples and the seed."""
    examples = examples.sort_by([(name, "ascending") for name in DOC_KEY])
    indices, values, labels = (
        examples[name].combine_chunks() for name in ("indices", "values", "label")
    )
    offsets = lengths_to_offsets(indices.value_lengths().to_numpy())
    rows = SparseRows(
        offsets, indices.flatten().to_numpy(), values.flatten().to_numpy()
    )
    labels = labels.to_numpy()
    parameters = start.copy()
    accumulators = np.full_like(start, INITIAL_ACCUMULATOR)
    decay = np.array([WEIGHT_DECAY, *[FACTOR_DECAY] * (len(start) - 1)])[:, None]
    order = np.resize(
        np.random.default_rng(seed).permutation(len(labels)),
        max(len(labels), MIN_STEPS * BATCH_ROWS),
    )
    for batch in np.array_split(order, len(order) // BATCH_ROWS):
        features, gradient = loss_gradient(parameters, rows.take(batch), labels[batch])
        gradient += decay * parameters[:, features]
        accumulators[:, features] += np.square(gradient)
        parameters[:, features] -= (
            LEARNING_RATE * gradient / np.sqrt(accumulators[:, features])
        )
    return pa.table({"n_examples": [len(labels)], "parameters": [parameters.tobytes()]})


def _metadata_hashes(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Hash each metadata column's value, including nulls. Numbers are first binned by sign and power of two."""

    def to_category(name: str) -> Column:
        if isinstance(docs.schema[name].dataType, NumericType):
            return (signum(finite(name)) * ceil(log2(1 + F.abs(finite(name))))).cast(
                "long"
            )
        return col(name).cast("string")

    return array(*(xxhash64(lit(name), to_category(name)) for name in metadata)).cast(
        "array<long>"
    )


def _feature_lists(texts: pa.Array, metadata: pa.ListArray) -> list:
    rows = featurize(texts, metadata)
    return [
        list_array(rows.offsets, rows.indices.astype(np.int32)),
        list_array(rows.offsets, rows.values),
    ]


def _predict_scores(
    parameters: np.ndarray, texts: pa.Array, metadata: pa.ListArray
) -> list:
    return [_sigmoid(logits(parameters, featurize(texts, metadata))[0])]


def _build_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    metadata: Sequence[str],
    max_examples: int,
) -> DataFrame:
    mean_labels = (
        labels.where(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(avg(col(label_col).cast("double")).alias("label"))
    )
    matched_labels = materialize(
        mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = sample_random(
        matched_labels, max_examples, key="doc_id", seed="examples"
    )
    metadata_hashes = _metadata_hashes(docs, metadata).alias("tags")
    labelled_docs = join_lookup(
        docs.select("doc_id", "text", metadata_hashes),
        sampled_labels,
        ["doc_id"],
        "inner",
        null_matters=False,
    )
    schema = "indices array<int>, values array<float>"
    examples = with_arrow_columns(
        labelled_docs, _feature_lists, [text_or_empty(), F.col("tags")], schema
    )
    examples = examples.select(
        "doc_id",
        xxhash64("text", "tags").alias("text_hash"),
        "label",
        "indices",
        "values",
    )
    return stage(examples.dropDuplicates(list(DOC_KEY)))


@dataclass(frozen=True)
class QualityModel:
    """A trained model: the weights and latent factors of all features, and the metadata column names."""

    parameters: np.ndarray
    metadata: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        *,
        metadata: Sequence[str] = (),
        max_examples: int = 30_000,
        rank: int = 8,
        epochs: int = 3,
        n_tasks: int = 6,
        seed: int = 0,
    ) -> QualityModel:
        """Train on the 0/1 values in column ``label_col`` of ``labels``, joined to ``docs`` on ``doc_id``.

        At most ``max_examples`` labelled documents are used, sampled by a hash of their id, and each of
        the ``n_tasks`` tasks holds its partition in memory. Null labels and ids are ignored, multiple
        labels for one document are averaged, and rows are deduplicated. With no training examples, every
        score is 0.5.
        """
        examples = _build_training_examples(
            docs, labels, label_col, metadata, max_examples
        )
        bucketed_examples = examples.withColumn(
            "share", pmod(xxhash64(lit(seed), *DOC_KEY), lit(n_tasks)).cast("int")
        )
        parameters = (
            np.random.default_rng(seed)
            .normal(0, INIT_SCALE, (1 + rank, N_FEATURES))
            .astype(np.float32)
        )
        parameters[0] = 0
        for epoch in range(epochs):
            train = partial(_train_partition, parameters, (seed, epoch))
            partition_models = (
                bucketed_examples.repartitionById(n_tasks, "share")
                .groupBy("share")
                .applyInArrow(
                    lambda partition: train(partition),
                    "n_examples long, parameters binary",
                )
                .collect()
            )
            if not partition_models:
                return cls(np.zeros_like(parameters), tuple(metadata))
            example_counts, parameter_blobs = zip(*sorted(partition_models))
            mean = np.average(
                [np.frombuffer(blob, np.float32) for blob in parameter_blobs],
                axis=0,
                weights=example_counts,
            )
            parameters = mean.astype(np.float32).reshape(parameters.shape)
        return cls(parameters, tuple(metadata))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1 given the full ``text`` and the metadata.

        A null text is scored as an empty string, and null metadata is its own category. Duplicate rows get
        the same score, other columns are preserved regardless of name, and empty input gives empty output.
        """
        inputs = [text_or_empty(), _metadata_hashes(docs, self.metadata)]
        return with_arrow_columns(
            docs, partial(_predict_scores, self.parameters), inputs, "score double"
        )
