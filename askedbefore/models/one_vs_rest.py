"""One-vs-rest training: one weighted logistic classifier per class within each tag.

MLlib's ``OneVsRest`` outputs no probabilities, cannot weight a row differently for each class, and rescans the data
for every iteration of every class. Here one pass over the cached rows runs an iteration for thousands of
classifiers across any number of tags: gradients are summed per partition and combined with ``treeReduce``.
Each classifier is equivalent to a separately fitted ``LogisticRegression(standardization=False)``.

Classes are fitted in blocks of bounded size, which are checkpointed in order as they finish. Each block scans only
the rows of its own tags, and a few blocks run concurrently to keep executors busy during driver-side optimizer steps.
"""

from __future__ import annotations

import hashlib
import logging
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass
from functools import cache
from itertools import islice
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, unwrap_udt

from askedbefore.execution import (
    MAX_CONCURRENT_JOBS,
    create_local_df,
    iter_concurrent_results,
    new_scratch_dir,
    run_concurrently,
)
from askedbefore.models import kernels
from askedbefore.models.features import FeatureSummary, Scaling, summarize_features
from askedbefore.models.lbfgs import BatchedLbfgs
from askedbefore.models.scoring import CLASSIFIER_SCHEMA, OneVsRestModel
from askedbefore.operators.classes import count_classes_per_tag
from askedbefore.operators.corpus import CLASS_KEY
from askedbefore.sources import files
from askedbefore.sources.tables import Table

log = logging.getLogger(__name__)

# Coefficient budget shared by concurrent blocks: 8 MB, plus 20 times that for L-BFGS history. A pass therefore
# collects at most TREE_FAN_IN partial sums of 2 MB each, regardless of the number of rows and classes.
MAX_BLOCK_COEFFICIENTS = 1_000_000
MAX_ROWS_PER_TASK = 250_000
TREE_FAN_IN = 16
CLASSES_PER_PAGE = 20_000


@dataclass(frozen=True)
class Training:
    """Hyperparameters for a tag's classifiers.

    Each classifier minimizes its weighted mean log loss plus ``penalty / 2`` times the squared L2 norm of its weights.
    With p positives among n rows, 'balanced' weights each positive by (n - p) / n and each negative by p / n.
    """

    penalty: float = 0.1
    weights: Literal["balanced", "none"] = "balanced"
    scaling: Scaling = "idf"
    max_iterations: int = 100
    tolerance: float = 1e-5

    def __post_init__(self) -> None:
        if self.weights not in ("balanced", "none"):
            raise ValueError(f"weights is 'balanced' or 'none', not {self.weights!r}.")
        if self.penalty < 0:
            raise ValueError("penalty cannot be negative.")


class TrainingPaused(Exception):
    """Raised when a run reaches ``max_blocks`` before finishing. The next run resumes from the checkpoint."""


@dataclass(frozen=True)
class CheckpointConfig:
    """Checkpoint settings for fitted classifiers, so that an interrupted run can be resumed.

    ``block_size`` caps the number of classifiers per checkpoint write. ``max_blocks`` pauses the run after that
    many writes, for training that has to fit into a limited time window.
    """

    folder: str
    block_size: int | None = None
    max_blocks: int | None = None


def fit_one_vs_rest(
    train: DataFrame,
    classes_df: DataFrame,
    config: Training | Mapping[str, Training] = Training(),
    progress: CheckpointConfig | None = None,
) -> OneVsRestModel:
    """Fit one classifier per class in ``classes_df`` on ``train`` (columns ``tag, id, answer_id, label, vector``).

    ``config`` is either shared or given per tag. Classifiers checkpointed in ``progress`` are reused if they were
    fitted on the same vectors with the same settings.
    """
    spark = train.sparkSession
    summaries, num_classes = run_concurrently(
        spark,
        lambda: summarize_features(train),
        lambda: count_classes_per_tag(classes_df),
    )
    if not summaries:
        return OneVsRestModel(create_local_df(spark, [], CLASSIFIER_SCHEMA), {}, {})
    settings = {
        tag: config if isinstance(config, Training) else config[tag]
        for tag in summaries
    }
    scales = {
        tag: summary.scale(settings[tag].scaling) for tag, summary in summaries.items()
    }

    progress = progress or CheckpointConfig(new_scratch_dir(spark))
    checkpoint_table = Table(
        spark, files.join(progress.folder, _fingerprint(summaries, settings))
    )
    num_coefficients = max(len(scale) + 1 for scale in scales.values())
    block_size = min(
        max(1, MAX_BLOCK_COEFFICIENTS // MAX_CONCURRENT_JOBS // num_coefficients),
        progress.block_size or math.inf,
    )
    table_properties = {
        "scales": {tag: scale.tolist() for tag, scale in scales.items()}
    }

    total_classes = sum(num_classes.values())
    num_fitted = checkpoint_table.properties().get("fitted", 0)
    pending_classes = _iter_sorted_classes(
        classes_df.join(checkpoint_table.read(), CLASS_KEY, "anti")
        if num_fitted
        else classes_df
    )
    blocks = islice(
        iter(lambda: list(islice(pending_classes, block_size)), []), progress.max_blocks
    )
    with ExitStack() as stack:

        @cache
        def get_batches(tags: frozenset[str]) -> RDD:
            num_rows = sum(summaries[tag].rows for tag in tags if tag in summaries)
            return stack.enter_context(
                _cached_batches(train.filter(col("tag").isin(*tags)), num_rows)
            )

        def make_fit_job(block: list[Row]) -> Callable[[], list[tuple]]:
            batches = get_batches(frozenset(row.tag for row in block))
            return lambda: _fit_block(batches, block, summaries, settings, num_classes)

        with closing(
            iter_concurrent_results(spark, map(make_fit_job, blocks))
        ) as fitted_blocks:
            for rows in fitted_blocks:
                num_fitted += len(rows)
                checkpoint_table.append(
                    create_local_df(spark, rows, CLASSIFIER_SCHEMA).coalesce(1),
                    fitted=num_fitted,
                    **table_properties,
                )
                log.info(
                    "Stored %d of %d classifiers in %s.",
                    num_fitted,
                    total_classes,
                    checkpoint_table.folder,
                )
    if num_fitted < total_classes:
        raise TrainingPaused(f"{num_fitted} of {total_classes} classifiers are stored.")
    return OneVsRestModel(checkpoint_table.read(), scales, num_classes)


def _iter_sorted_classes(classes_df: DataFrame) -> Iterator[Row]:
    """Yield classes ordered by tag and label, using keyset pagination."""
    remaining_df = classes_df
    while (
        len(page := remaining_df.orderBy("tag", "label").take(CLASSES_PER_PAGE))
        == CLASSES_PER_PAGE
    ):
        yield from page
        last = page[-1]
        remaining_df = classes_df.filter(
            (col("tag") > last.tag)
            | ((col("tag") == last.tag) & (col("label") > last.label))
        )
    yield from page


def _fingerprint(
    summaries: Mapping[str, FeatureSummary], settings: Mapping[str, Training]
) -> str:
    inputs = [
        (tag, summary.rows, summary.digest, settings[tag])
        for tag, summary in summaries.items()
    ]
    return hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]


@contextmanager
def _cached_batches(train: DataFrame, rows: int) -> Iterator[RDD]:
    """Cache the training rows as an RDD of ``(tag, labels, batch)``, evenly partitioned despite tag or class skew.

    An RDD is used because every pass repeats the same small aggregation: query planning would take longer than
    execution, and DataFrames have no tree aggregation. Lost partitions are recomputed from ``train``.
    """

    def serialize_batches(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            labels = record_batch["label"].to_numpy()
            for (
                tag,
                row_indices,
                (num_rows, columns, flat_indices, values),
            ) in kernels.iter_batches(record_batch["tag"], record_batch["vector"]):
                # Downcast, since every pass rereads this data and multiplies in single precision anyway.
                flat_indices = flat_indices.astype(
                    np.min_scalar_type(num_rows * len(columns))
                )
                batch = num_rows, columns, flat_indices, values.astype(np.float32)
                yield pa.record_batch(
                    {"packed": [pickle.dumps((tag, labels[row_indices], batch))]}
                )

    parallelism = train.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(parallelism, rows // kernels.ROWS_PER_BATCH + 1),
        math.ceil(rows / MAX_ROWS_PER_TASK),
    )
    # A fixed row order makes the sums, and therefore the classifiers, deterministic across runs.
    sorted_df = train.repartition(
        num_partitions, "id", "answer_id"
    ).sortWithinPartitions("tag", "id", "answer_id")
    unwrapped_df = sorted_df.select(
        "tag", "label", unwrap_udt("vector").alias("vector")
    )
    serialized_rdd = unwrapped_df.mapInArrow(serialize_batches, "packed binary").rdd
    batches = serialized_rdd.map(lambda row: pickle.loads(row.packed)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        yield batches
    finally:
        batches.unpersist()


class _TagOptimizer:
    """Optimizes one tag's classifiers within a block. Coefficients sent to tasks apply to the unscaled vectors."""

    def __init__(self, classes: list[Row], summary: FeatureSummary, config: Training):
        self.labels = np.array([row.label for row in classes])
        positive_counts = np.array([row.train_rows for row in classes])
        binary_counts = np.stack([summary.rows - positive_counts, positive_counts])
        is_balanced = config.weights == "balanced"
        self._side_weights = (
            0.5 / np.maximum(binary_counts, 1)
            if is_balanced
            else np.full(binary_counts.shape, 1 / summary.rows)
        )

        scale = summary.scale(config.scaling)
        self._scale = np.append(scale, 1.0)
        self._penalty = np.append(np.full(len(scale), float(config.penalty)), 0.0)
        # Round to float32: the last digits of the moments depend on summation order and must not affect the optimizer.
        self._mean = summary.mean.astype(np.float32) * scale
        self._curvature = (
            summary.variance.astype(np.float32) * scale**2 + 4 * config.penalty + 1e-6
        )
        initial_point = np.zeros((len(classes), len(scale) + 1))
        self.optimizer = BatchedLbfgs(
            initial_point, self._precondition, config.max_iterations, config.tolerance
        )

    def _precondition(self, gradient: np.ndarray) -> np.ndarray:
        """Precondition the gradient as if features were standardized, so their scales don't slow convergence."""
        weights = (gradient[:, :-1] - self._mean * gradient[:, -1:]) / self._curvature
        return np.column_stack([weights, gradient[:, -1] - weights @ self._mean])

    def request(self) -> kernels.LossRequest:
        """Return the labels, trial coefficients and sample weights of the active classifiers."""
        active = self.optimizer.active
        # Tasks multiply in single precision, which is faster; the sums over batches stay in double precision.
        coefficients = (self.optimizer.trial[active] * self._scale).astype(
            np.float32, order="F"
        )
        return self.labels[active], coefficients, *self._side_weights[:, active]

    def update(self, total: np.ndarray) -> None:
        """Add the L2 penalty to the aggregated gradient and loss of the last request, and take an optimizer step."""
        trial = self.optimizer.trial[self.optimizer.active]
        loss = total[:, -1] + (trial * trial) @ self._penalty / 2
        self.optimizer.update(loss, total[:, :-1] * self._scale + trial * self._penalty)

    def solutions(self) -> dict[int, tuple[float, list[float]]]:
        """Return the intercept and weights for each label."""
        points = self.optimizer.point.tolist()
        return {
            label: (point[-1], point[:-1])
            for label, point in zip(self.labels.tolist(), points)
        }


def _fit_block(
    batches: RDD,
    block: list[Row],
    summaries: Mapping[str, FeatureSummary],
    settings: Mapping[str, Training],
    num_classes: Mapping[str, int],
) -> list[tuple]:
    """Fit a block of classes and return rows matching ``CLASSIFIER_SCHEMA``. Single-class tags need no fitting."""
    classes_by_tag = {
        tag: [row for row in block if row.tag == tag]
        for tag in {row.tag for row in block}
    }
    tag_optimizers = {
        tag: _TagOptimizer(rows, summaries[tag], settings[tag])
        for tag, rows in classes_by_tag.items()
        if num_classes[tag] > 1
    }
    while requests := {
        tag: tag_optimizer.request()
        for tag, tag_optimizer in tag_optimizers.items()
        if tag_optimizer.optimizer.active.any()
    }:
        for tag, total in _summed_losses(batches, requests).items():
            tag_optimizers[tag].update(total)

    solutions = {
        (tag, label): solution
        for tag, tag_optimizer in tag_optimizers.items()
        for label, solution in tag_optimizer.solutions().items()
    }
    return [
        (
            row.tag,
            row.answer_id,
            row.label,
            row.train_rows,
            *solutions.get((row.tag, row.label), (None, None)),
        )
        for row in block
    ]


def _summed_losses(
    batches: RDD, requests: Mapping[str, kernels.LossRequest]
) -> dict[str, np.ndarray]:
    """Aggregate each requested classifier's gradient and loss by tag, in one pass over the training rows."""
    broadcast_requests = batches.context.broadcast(requests)

    def sum_partition(partition: Iterable[tuple]) -> Iterator[dict[str, np.ndarray]]:
        requests_by_tag = broadcast_requests.value
        totals = {}
        for tag, row_labels, batch in partition:
            if tag in requests_by_tag:
                num_classifiers, num_coefficients = requests_by_tag[tag][1].shape
                if tag not in totals:
                    totals[tag] = np.zeros(
                        (num_classifiers, num_coefficients + 1), order="F"
                    )
                kernels.accumulate_loss_and_gradient(
                    totals[tag], batch, row_labels, requests_by_tag[tag]
                )
        yield totals

    def merge_totals(left: dict, right: dict) -> dict:
        return left | {tag: left.get(tag, 0) + total for tag, total in right.items()}

    depth = max(1, math.ceil(math.log(batches.getNumPartitions(), TREE_FAN_IN)))
    try:
        return batches.mapPartitions(sum_partition).treeReduce(merge_totals, depth)
    finally:
        broadcast_requests.destroy()
