"""Learning to rank: one gradient-boosted tree model per tag scores (question, class) candidate pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    posexplode,
    transform,
    xxhash64,
)

from askedbefore.execution import map_concurrently, materialize
from askedbefore.functions.ranking import positive_probability
from askedbefore.operators.classes import count_classes_per_tag
from askedbefore.operators.similarity import Centroids, TermMatrix, centroid_cosines
from askedbefore.operators.splitting import ModelDatasets
from askedbefore.operators.standings import (
    ROW_KEY,
    find_true_class_indices,
    iter_row_batches,
    predict_top_classes,
    compute_true_ranks,
)
from askedbefore.operators.tiles import map_tiles

FEATURES = ["cosine", "behind_best", "overlap", "popularity"]
CELL_KEY = ["tag", *FEATURES]
# Trees only compare a feature with a few split thresholds, so similarities are quantized to this many steps.
SIMILARITY_STEPS = 50
# Cardinality of each feature; popularity is the base-2 logarithm of the label.
CELL_SHAPE = (SIMILARITY_STEPS + 1, SIMILARITY_STEPS + 1, SIMILARITY_STEPS + 1, 32)


def boosted_ranks(
    datasets: ModelDatasets, num_trees: int = 10, max_depth: int = 4, seed: int = 42
) -> DataFrame:
    """Fit one model per tag on the training split and compute ``true_rank`` for each test row.

    Each row is paired with every class of its tag, without negative sampling. Candidates with identical quantized
    features are aggregated into one *cell*, so training and scoring use a table bounded by the feature
    cardinalities. Candidates are counted and ranked in the task that computes their features, and are never
    materialized.
    """
    spark, (rows_df, classes_df) = (
        datasets.rows.sparkSession,
        _prepare_rows_and_classes(datasets),
    )
    schema = ", ".join(
        [
            "tag string",
            *(f"{name} bigint" for name in [*FEATURES, "relevant", "irrelevant"]),
        ]
    )
    count_aggs = F.sum("relevant").alias("relevant"), F.sum("irrelevant").alias(
        "irrelevant"
    )
    cells_df = materialize(
        map_tiles(rows_df, classes_df, "label", _count_cells, schema)
        .groupBy(*CELL_KEY)
        .agg(*count_aggs)
    )
    num_classes = count_classes_per_tag(datasets.classes)

    def score_tag(tag: str) -> tuple[np.ndarray, np.ndarray]:
        gbt = GBTClassifier(
            weightCol="weight",
            maxIter=num_trees,
            maxDepth=max_depth,
            stepSize=0.3,
            seed=seed,
        )
        tag_cells_df = cells_df.filter(col("tag") == tag)
        scored_df = (
            _fit_and_score(gbt, tag_cells_df, num_classes[tag])
            if num_classes[tag] > 1
            else tag_cells_df.withColumn("score", lit(1.0))
        )
        *features, scores = (
            column.to_numpy()
            for column in scored_df.select(*FEATURES, "score").toArrow().columns
        )
        return np.ravel_multi_index(features, CELL_SHAPE, order="F"), scores

    cell_scores = spark.sparkContext.broadcast(
        dict(zip(num_classes, map_concurrently(spark, score_tag, num_classes)))
    )

    def make_scorer(
        block: pa.RecordBatch,
    ) -> Callable[[pa.RecordBatch], list[np.ndarray]]:
        scores_by_cell = np.bincount(*cell_scores.value[block["tag"][0].as_py()])
        encode_cells = _make_cell_encoder(block)
        return lambda batch: [scores_by_cell.take(encode_cells(batch), mode="clip")]

    return compute_true_ranks(
        rows_df.filter(~col("trains")), classes_df, make_scorer
    ).drop("method")


def _fit_and_score(
    gbt: GBTClassifier, cells_df: DataFrame, num_classes: int
) -> DataFrame:
    """Fit and score one tag's cells, weighting each row's true class to balance all its negative classes."""
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        cells_df
    )
    label_weights = array("irrelevant", col("relevant") * (num_classes - 1))
    train_df = assembled_df.select(
        "features", posexplode(label_weights).alias("label", "weight")
    ).filter(col("weight") > 0)
    scored_df = gbt.fit(train_df).transform(assembled_df)
    return scored_df.select(
        *CELL_KEY, positive_probability(col("probability")).alias("score")
    )


def _prepare_rows_and_classes(datasets: ModelDatasets) -> tuple[DataFrame, DataFrame]:
    """Build the row and class DataFrames used to compute candidate features.

    Each row has its vector, hashed ``words`` and top cosine similarity. Each class has its centroid and the
    hashed words of its original question.
    """
    centroids = Centroids.fit(datasets)
    term_hashes = transform(array_distinct("terms"), lambda term: xxhash64(term))
    words_df = datasets.rows.select(
        *ROW_KEY, "kind", coalesce(term_hashes, array()).alias("words")
    )
    vectors_df = centroids.rows.select(*ROW_KEY, "trains", "entries")
    top_scores_df = predict_top_classes(
        vectors_df, centroids.classes, centroid_cosines
    ).select(*ROW_KEY, "top_score")
    originals = words_df.filter(col("kind") == "original").groupBy("tag", "label")
    originals = originals.agg(
        array_distinct(flatten(collect_list("words"))).alias("words")
    )
    classes_df = centroids.classes.join(originals, ["tag", "label"], "left")
    return (
        materialize(
            vectors_df.join(top_scores_df, ROW_KEY).join(words_df.drop("kind"), ROW_KEY)
        ),
        materialize(classes_df.withColumn("words", coalesce("words", array()))),
    )


def _make_cell_encoder(block: pa.RecordBatch) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Return a function that maps a batch of rows to cell ids, one per row and class in ``block``.

    A cell id packs the quantized features into one integer, with the first feature least significant.
    """
    compute_cosines = centroid_cosines(block)
    original_terms = TermMatrix(block["words"])
    word_counts = block["words"].value_lengths().to_numpy()
    popularity = np.floor(np.log2(block["label"].to_numpy() + 1.0))

    def encode_cells(rows: pa.RecordBatch) -> np.ndarray:
        (cosines,), intersection_sizes = compute_cosines(rows), original_terms.products(
            rows["words"]
        )
        jaccard = intersection_sizes / np.maximum(
            rows["words"].value_lengths().to_numpy()[:, None]
            + word_counts
            - intersection_sizes,
            1,
        )
        cell_ids = popularity
        for similarity in (
            jaccard,
            rows["top_score"].to_numpy()[:, None] - cosines,
            cosines,
        ):
            similarity *= SIMILARITY_STEPS
            similarity -= 1e-9
            np.ceil(similarity, out=similarity)
            cell_ids = np.add(
                similarity, cell_ids * (SIMILARITY_STEPS + 1), out=similarity
            )
        return cell_ids.astype(np.int64)

    return encode_cells


def _count_cells(
    rows: pa.RecordBatch, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count relevant and irrelevant training candidates for every cell in a tile, including test-only cells."""
    train_counts, relevant_counts, seen_in_test = (
        np.zeros(np.prod(CELL_SHAPE), dtype) for dtype in (np.int64, np.int64, bool)
    )
    for block in blocks:
        encode_cells = _make_cell_encoder(block)
        for batch in iter_row_batches(rows, block):
            cell_ids = encode_cells(batch)
            is_train = batch["trains"].to_numpy(zero_copy_only=False)
            row_indices, true_class_indices = find_true_class_indices(batch, block)
            np.add.at(train_counts, cell_ids[is_train].ravel(), 1)
            np.add.at(
                relevant_counts,
                cell_ids[row_indices, true_class_indices][is_train[row_indices]],
                1,
            )
            seen_in_test[cell_ids[~is_train]] = True
    used_cell_ids = np.flatnonzero(seen_in_test | (train_counts > 0))
    features = dict(
        zip(FEATURES, np.unravel_index(used_cell_ids, CELL_SHAPE, order="F"))
    )
    counts = {
        "relevant": relevant_counts[used_cell_ids],
        "irrelevant": train_counts[used_cell_ids] - relevant_counts[used_cell_ids],
    }
    yield pa.record_batch(
        {"tag": pa.repeat(rows["tag"][0], len(used_cell_ids))} | features | counts
    )
