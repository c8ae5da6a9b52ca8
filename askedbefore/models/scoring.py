"""Score questions with a fitted one-vs-rest model."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    flatten,
    sort_array,
    struct,
    unwrap_udt,
)
from pyspark.sql.types import StructType

from askedbefore.execution import materialize, union_all
from askedbefore.models import kernels
from askedbefore.operators.skew import top_k_per_group
from askedbefore.operators.standings import Scorer

CLASSIFIER_SCHEMA = "tag string, answer_id bigint, label int, positives bigint, intercept double, weights array<double>"

# Maximum number of coefficients per broadcast (64 MB).
MAX_BROADCAST_COEFFICIENTS = 8_000_000
# Maximum number of (row, class) scores a task computes per batch (16 MB), regardless of the number of classes.
MAX_BATCH_SCORES = 2_000_000
# Coefficients are quantized to multiples of this so that their products with integer counts sum exactly. A body's
# scores are then independent of the matrix product's summation order, and therefore of the other rows in the batch.
COEFFICIENT_GRID = 2.0**-36

# Builds output rows from a batch's non-vector columns, its probability matrix and the label of the first matrix column.
ScoreBatchFormatter = Callable[[pa.RecordBatch, np.ndarray, int], pa.RecordBatch]


@dataclass(frozen=True)
class OneVsRestModel:
    """One logistic classifier per tag and class, stored as rows of :data:`CLASSIFIER_SCHEMA`.

    A class's probability is the sigmoid of ``intercept + weights . (vector * scales[tag])``. If a tag has only
    one class, that class has no weights or intercept and its probability is 1.
    """

    classifiers: DataFrame
    scales: Mapping[str, np.ndarray]
    num_classes: Mapping[str, int]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Replace ``vector`` with ``scores``, the probability of every class. Drop rows whose tag has no classes.

        A model within the broadcast limit is applied without a shuffle. A larger model is applied in blocks
        of labels, in which case the columns other than ``vector`` must uniquely identify a row.
        """

        def format_score_arrays(
            batch: pa.RecordBatch, scores: np.ndarray, first_label: int
        ) -> pa.RecordBatch:
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * scores.shape[1]
            with_first_label = batch.append_column(
                "first_label", np.full(len(batch), first_label, np.int32)
            )
            return with_first_label.append_column(
                "scores", pa.ListArray.from_arrays(offsets, scores.ravel())
            )

        blocks = self._by_block(
            rows, format_score_arrays, "first_label int, scores array<double>"
        )
        if len(blocks) == 1:
            return blocks[0].drop("first_label")
        merged_scores = flatten(
            sort_array(collect_list(struct("first_label", "scores")))["scores"]
        )
        return (
            union_all(blocks)
            .groupBy(*rows.drop("vector").columns)
            .agg(merged_scores.alias("scores"))
        )

    def ranked(self, rows: DataFrame) -> DataFrame:
        """Replace ``vector`` with ``true_rank``, the rank of the row's ``label`` in the :meth:`transform` scores.

        All classes are scored, but tasks emit only the count of higher-ranked classes. If the model is applied in
        blocks, each row is first joined to the score of its true class.
        """
        keys = rows.drop("vector").columns

        def with_true_class_score(
            batch: pa.RecordBatch, scores: np.ndarray, first_label: int
        ) -> pa.RecordBatch:
            col_indices = batch["label"].to_numpy() - first_label
            row_indices = np.flatnonzero(
                (col_indices >= 0) & (col_indices < scores.shape[1])
            )
            return batch.take(row_indices).append_column(
                "own_score", scores[row_indices, col_indices[row_indices]]
            )

        def count_higher_ranked(
            batch: pa.RecordBatch, scores: np.ndarray, first_label: int
        ) -> pa.RecordBatch:
            if "own_score" not in batch.column_names:
                batch = with_true_class_score(batch, scores, first_label)
            true_scores = batch["own_score"].to_numpy()[:, None]
            is_lower_label = (
                np.arange(scores.shape[1]) + first_label
                < batch["label"].to_numpy()[:, None]
            )
            num_ahead = np.count_nonzero(
                (scores > true_scores) | ((scores == true_scores) & is_lower_label),
                axis=1,
            )
            return batch.append_column("ahead", num_ahead)

        if len(self._block_starts()) <= 1:
            [counts] = self._by_block(
                rows, count_higher_ranked, "own_score double, ahead bigint"
            )
        else:
            rows = materialize(rows)
            scored_rows = rows.join(
                union_all(
                    self._by_block(rows, with_true_class_score, "own_score double")
                ),
                keys,
            )
            counts = union_all(
                self._by_block(scored_rows, count_higher_ranked, "ahead bigint")
            )
            counts = counts.groupBy(keys).agg(F.sum("ahead").alias("ahead"))
        return counts.select(*keys, (col("ahead") + 1).cast("int").alias("true_rank"))

    def best(self, rows: DataFrame, k: int | None = None) -> DataFrame:
        """Replace ``vector`` with one ``label, probability, place`` row per top-``k`` class (all classes by default).

        Ties are broken by lowest label. The top ``k`` are selected during scoring, so tasks emit at most ``k``
        scores per row and block.
        """
        if k is not None and k < 1:
            raise ValueError("k must be at least 1.")

        def format_top_k(
            batch: pa.RecordBatch, scores: np.ndarray, first_label: int
        ) -> pa.RecordBatch:
            col_indices = kernels.top_k_columns(scores, k)
            row_indices, ranks = np.indices(col_indices.shape, np.int32).reshape(2, -1)
            top_k = batch.take(row_indices).append_column(
                "label", (col_indices.ravel() + first_label).astype(np.int32)
            )
            top_k = top_k.append_column(
                "probability", scores[row_indices, col_indices.ravel()]
            )
            return top_k.append_column("place", ranks + 1)

        blocks = self._by_block(
            rows, format_top_k, "label int, probability double, place int"
        )
        if len(blocks) == 1:
            return blocks[0]
        order = [desc("probability"), "label"]
        keys = rows.drop("vector").columns
        return top_k_per_group(
            union_all(blocks), keys, order, k or max(self.num_classes.values())
        )

    def scorer(self) -> Scorer:
        """Return a scorer that applies a block of one tag's ``classifiers`` to rows with an unwrapped ``vector``."""
        scales = self.scales
        num_classes = self.num_classes

        def make_block_scorer(
            block: pa.RecordBatch,
        ) -> Callable[[pa.RecordBatch], list[np.ndarray]]:
            tag = block["tag"][0].as_py()
            matrix = _build_coefficient_matrix(
                block.select(["weights", "intercept"]).to_pandas(),
                scales[tag],
                num_classes[tag],
            )
            column_major_matrix = np.asfortranarray(matrix)

            def score_batch(rows: pa.RecordBatch) -> list[np.ndarray]:
                [(_, _, batch)] = kernels.iter_batches(
                    rows["tag"], rows["vector"], len(rows)
                )
                return [kernels.predict_probabilities(batch, column_major_matrix)]

            return score_batch

        return make_block_scorer

    def _by_block(
        self, rows: DataFrame, formatter: ScoreBatchFormatter, added_schema: str
    ) -> list[DataFrame]:
        """Score ``rows`` against each broadcast-sized block of labels and return the formatted output per block."""
        rows = rows.where(col("tag").isin(list(self.num_classes)))
        starts = self._block_starts()
        if len(starts) <= 1:
            return [_score_rows(rows, self._whole_model, 0, formatter, added_schema)]

        rows, scored_blocks = materialize(rows), []
        for start in starts:
            block = self._broadcast(
                self.classifiers.where(
                    col("label").between(start, start + starts.step - 1)
                )
            )
            scored_blocks.append(
                materialize(_score_rows(rows, block, start, formatter, added_schema))
            )
            block.destroy()
        return scored_blocks

    def _block_starts(self) -> range:
        width = sum(len(scale) + 1 for scale in self.scales.values())
        return range(
            0,
            max(self.num_classes.values(), default=0),
            max(1, MAX_BROADCAST_COEFFICIENTS // max(width, 1)),
        )

    @cached_property
    def _whole_model(self) -> Broadcast:
        return self._broadcast(self.classifiers)

    def _broadcast(self, classifiers: DataFrame) -> Broadcast:
        """Broadcast one coefficient matrix per tag, ordered by label, with weights premultiplied by the tag's scale."""
        matrices = {
            tag: np.zeros((0, len(scale) + 1)) for tag, scale in self.scales.items()
        }
        classifiers_pdf = (
            classifiers.select("tag", "label", "intercept", "weights")
            .toArrow()
            .to_pandas()
        )
        for tag, group in classifiers_pdf.sort_values("label").groupby("tag"):
            matrices[tag] = _build_coefficient_matrix(
                group, self.scales[tag], self.num_classes[tag]
            )
        return classifiers.sparkSession.sparkContext.broadcast(matrices)


def _build_coefficient_matrix(
    classifiers: pd.DataFrame, scale: np.ndarray, num_classes: int
) -> np.ndarray:
    if num_classes == 1:
        return np.append(np.zeros_like(scale), np.inf)[None, :]
    coefficients = np.column_stack(
        [np.stack(classifiers["weights"]) * scale, classifiers["intercept"]]
    )
    return np.rint(coefficients / COEFFICIENT_GRID) * COEFFICIENT_GRID


def _score_rows(
    rows: DataFrame,
    matrices: Broadcast,
    first_label: int,
    formatter: ScoreBatchFormatter,
    added_schema: str,
) -> DataFrame:
    def score_partition(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        max_classes = max([1, *map(len, matrices.value.values())])
        batch_size = min(
            kernels.ROWS_PER_BATCH, max(1, MAX_BATCH_SCORES // max_classes)
        )
        for record_batch in record_batches:
            for tag, row_indices, batch in kernels.iter_batches(
                record_batch["tag"], record_batch["vector"], batch_size
            ):
                keys = record_batch.drop_columns("vector").take(row_indices)
                yield formatter(
                    keys,
                    kernels.predict_probabilities(batch, matrices.value[tag]),
                    first_label,
                )

    schema = StructType(
        [*rows.drop("vector").schema, *StructType.fromDDL(added_schema)]
    ).toNullable()
    return rows.withColumn("vector", unwrap_udt("vector")).mapInArrow(
        score_partition, schema
    )
