"""Rank each row's true class among all classes of its tag, without storing or shuffling the full score matrix.

Every row is scored against every class within a tile. Each tile emits only partial aggregates (counts and the top
score), which Spark merges per row. Classes are ranked by descending score, and ties go to the lower label.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from askedbefore.execution import materialize
from askedbefore.functions.batches import find
from askedbefore.operators.tiles import map_own_tiles, map_tiles

ROW_KEY = ["id", "tag", "answer_id", "label"]
# Small enough to fit in the CPU cache.
SCORES_PER_BATCH = 100_000
MAX_BATCH_ROWS = 1024

# Takes a block of classes and returns a function that maps a batch of rows to one score matrix per method.
Scorer = Callable[[pa.RecordBatch], Callable[[pa.RecordBatch], Sequence[np.ndarray]]]


def iter_row_batches(
    rows: pa.RecordBatch, block: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Slice ``rows`` into batches sized to bound the score matrix against the classes in ``block``."""
    batch_size = min(MAX_BATCH_ROWS, max(1, SCORES_PER_BATCH // len(block)))
    return (rows.slice(start, batch_size) for start in range(0, len(rows), batch_size))


def find_true_class_indices(
    rows: pa.RecordBatch, block: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of rows whose true class is in ``block``, and the column indices of those classes."""
    return find(block["label"].to_numpy(), rows["label"].to_numpy())


class _RankAccumulator:
    """Running rank statistics for a tile's rows under one scoring method, accumulated across class blocks."""

    def __init__(self, size: int):
        self.true_score = np.full(size, -np.inf)
        self.top_label = np.zeros(size, np.int32)
        self.top_score = np.full(size, -np.inf)
        self.ahead = np.zeros(size, np.int64)
        self.level = np.zeros(size, np.int64)

    def keep_best(
        self, row_indices: np.ndarray, labels: np.ndarray, scores: np.ndarray
    ) -> None:
        """Update each row's top label and score. Blocks arrive in label order, so a tie keeps the lower label."""
        top_indices = scores.argmax(axis=1)
        top_scores = scores[np.arange(len(scores)), top_indices]
        is_higher = top_scores > self.top_score[row_indices]
        (
            self.top_label[row_indices[is_higher]],
            self.top_score[row_indices[is_higher]],
        ) = (labels[top_indices[is_higher]], top_scores[is_higher])


def predict_top_classes(df: DataFrame, classes: DataFrame, scorer: Scorer) -> DataFrame:
    """Return ``true_score``, ``top_label`` and ``top_score`` for each row and zero-based ``method`` index."""

    def predict_tile(
        tile: pa.RecordBatch, blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        accumulators = defaultdict(lambda: _RankAccumulator(len(tile)))
        for block in blocks:
            score_batch = scorer(block)
            labels = block["label"].to_numpy()
            for row_indices, batch in _iter_indexed_batches(tile, block):
                true_indices = find_true_class_indices(batch, block)
                for method, scores in enumerate(score_batch(batch)):
                    accumulators[method].true_score[row_indices[true_indices[0]]] = (
                        scores[true_indices]
                    )
                    accumulators[method].keep_best(row_indices, labels, scores)
        return _iter_rank_stats_batches(tile, accumulators)

    return _merge_rank_stats(
        map_tiles(df, classes, "label", predict_tile, _rank_stats_schema(df))
    )


def compute_true_ranks(
    df: DataFrame, classes: DataFrame, scorer: Scorer, decimals: int | None = None
) -> DataFrame:
    """Like :func:`predict_top_classes`, plus ``true_rank`` and the number of other classes tied with the true class.

    If ``decimals`` is set, scores are rounded before comparison so floating-point summation order cannot break ties.
    """

    def round_scores(scores: np.ndarray) -> np.ndarray:
        return scores if decimals is None else np.round(scores, decimals)

    def rank_tile(
        tile: pa.RecordBatch, blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        accumulators = defaultdict(lambda: _RankAccumulator(len(tile)))
        for block in blocks:
            score_batch = scorer(block)
            labels = block["label"].to_numpy()
            for row_indices, batch in _iter_indexed_batches(tile, block):
                is_lower_label = labels < batch["label"].to_numpy()[:, None]
                true_scores = (
                    batch["own_scores"].flatten().to_numpy().reshape(len(batch), -1)
                )
                for method, scores in enumerate(map(round_scores, score_batch(batch))):
                    true_score = round_scores(true_scores[:, [method]])
                    acc = accumulators[method]
                    is_tied = scores == true_score
                    acc.true_score[row_indices] = true_scores[:, method]
                    acc.ahead[row_indices] += np.count_nonzero(
                        (scores > true_score) | (is_tied & is_lower_label), axis=1
                    )
                    acc.level[row_indices] += np.count_nonzero(is_tied, axis=1)
                    acc.keep_best(row_indices, labels, scores)
        return _iter_rank_stats_batches(tile, accumulators)

    scored_df = materialize(_with_true_class_scores(df, classes, scorer))
    partial_stats = map_tiles(
        scored_df, classes, "label", rank_tile, _rank_stats_schema(df)
    )
    true_rank = (F.sum("ahead") + 1).cast("int")
    tie_count = (F.sum("level") - 1).cast("int")
    return _merge_rank_stats(
        partial_stats, true_rank.alias("true_rank"), tie_count.alias("tied_classes")
    )


def _with_true_class_scores(
    df: DataFrame, classes: DataFrame, scorer: Scorer
) -> DataFrame:
    """Add ``own_scores``, the true class's score per method, using the same arithmetic as other scores so ties are exact."""

    def score_true_classes(
        tile: pa.RecordBatch, blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            score_batch = scorer(block)
            for batch in iter_row_batches(
                tile.take(find_true_class_indices(tile, block)[0]), block
            ):
                true_scores = np.column_stack(
                    [
                        scores[find_true_class_indices(batch, block)]
                        for scores in score_batch(batch)
                    ]
                )
                offsets = (
                    np.arange(len(batch) + 1, dtype=np.int32) * true_scores.shape[1]
                )
                yield batch.append_column(
                    "own_scores", pa.ListArray.from_arrays(offsets, true_scores.ravel())
                )

    return map_own_tiles(
        df,
        classes,
        "label",
        score_true_classes,
        f"{_schema_ddl(df)}, own_scores array<double>",
    )


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)


def _rank_stats_schema(df: DataFrame) -> str:
    stats_ddl = (
        "true_score double, top_label int, top_score double, ahead bigint, level bigint"
    )
    return f"{_schema_ddl(df.select(ROW_KEY))}, method bigint, {stats_ddl}"


def _iter_indexed_batches(
    tile: pa.RecordBatch, block: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    start = 0
    for batch in iter_row_batches(tile, block):
        yield np.arange(start, start + len(batch)), batch
        start += len(batch)


def _iter_rank_stats_batches(
    tile: pa.RecordBatch, accumulators: dict[int, _RankAccumulator]
) -> Iterator[pa.RecordBatch]:
    key_columns = {name: tile[name] for name in ROW_KEY}
    for method, acc in accumulators.items():
        yield pa.record_batch(
            key_columns | {"method": np.full(len(tile), method, np.int64)} | vars(acc)
        )


def _merge_rank_stats(partial_stats: DataFrame, *extra_aggs: Column) -> DataFrame:
    # Each row has only one partial result per tile, so aggregate after the shuffle to sort only once.
    return (
        partial_stats.repartition(*ROW_KEY)
        .groupBy(*ROW_KEY, "method")
        .agg(
            F.max("true_score").alias("true_score"),
            max_by("top_label", struct("top_score", -col("top_label"))).alias(
                "top_label"
            ),
            F.max("top_score").alias("top_score"),
            *extra_aggs,
        )
    )
