"""Shared training utilities: model fitting on a bounded sample and the Adam optimizer."""

from collections.abc import Callable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from seekerlens.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    to_list_array,
)
from seekerlens.llm.texts import with_text_features

Model = TypeVar("Model")


class Examples(NamedTuple):
    """Labels and sparse features (CSR format) for a bounded training sample."""

    labels: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def dense(self, row_idx: np.ndarray, num_features: int) -> np.ndarray:
        """Return the selected rows as a dense matrix."""
        lengths = self.offsets[row_idx + 1] - self.offsets[row_idx]
        value_idx = concat_ranges(self.offsets[row_idx], lengths)
        matrix = np.zeros((len(row_idx), num_features), np.float32)
        matrix[lengths_to_run_ids(lengths), self.columns[value_idx]] = self.values[
            value_idx
        ]
        return matrix


def fit_on_sample(
    docs: DataFrame,
    sample: DataFrame,
    label_col: str,
    feature_fn: Callable[[pa.Array], np.ndarray],
    fit_fn: Callable[[Examples], Model],
) -> Model:
    """Extract features from the full texts of a `bounded_sample` and fit a model on them.

    `feature_fn` runs map-side, so texts are not shuffled. A single task then runs `fit_fn` on the
    examples in id order, and only the model is collected to the driver. Texts with no features are
    dropped, and rows are deduplicated by id so that the task's input never exceeds the sample size.
    """

    def extract_sparse_features(texts: pa.Array) -> dict:
        matrix = feature_fn(texts)
        rows, columns = np.nonzero(matrix)
        lengths = np.bincount(rows, minlength=len(texts))
        return {
            "columns": to_list_array(columns.astype(np.int16), lengths),
            "values": to_list_array(matrix[rows, columns], lengths),
        }

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            model = fit_fn(
                _table_to_examples(pa.Table.from_batches(all_batches), label_col)
            )
            yield pa.record_batch({"model": [cloudpickle.dumps(model)]})

    sampled_docs = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    features = (
        with_text_features(
            sampled_docs,
            extract_sparse_features,
            "columns array<short>, values array<float>",
        )
        .where(F.size("columns") > 0)
        .groupBy("doc_id", label_col)
        .agg(F.min(F.struct("columns", "values")).alias("row"))
        .select("doc_id", label_col, "row.*")
    )
    training_data = features.repartition(1).sortWithinPartitions("doc_id", label_col)
    if model_rows := training_data.mapInArrow(fit_partition, "model binary").collect():
        return cloudpickle.loads(model_rows[0].model)
    return fit_fn(
        _table_to_examples(to_arrow_schema(features.schema).empty_table(), label_col)
    )


def _table_to_examples(table: pa.Table, label_col: str) -> Examples:
    (columns, lengths), (values, _) = from_list_array(
        table["columns"]
    ), from_list_array(table["values"])
    return Examples(
        np.asarray(table[label_col]), columns, values, lengths_to_offsets(lengths)
    )


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates weights in place with per-weight step sizes."""

    def __init__(self, weights: np.ndarray, rate: float):
        self.weights = weights
        self.rate = rate
        self.steps = 0
        self.mean = np.zeros_like(weights)
        self.square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient * gradient - self.square)
        step_size = self.rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        self.weights -= step_size * self.mean / (np.sqrt(self.square) + 1e-8)
