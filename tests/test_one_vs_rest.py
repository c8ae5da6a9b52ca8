"""Tests for the one-vs-rest trainer: MLlib parity, block-wise training, checkpoint recovery and scoring."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF
from pyspark.sql.functions import col, lit, when

from askedbefore.execution import create_local_df
from askedbefore.functions.ranking import positive_probability
from askedbefore.models import one_vs_rest as trainer
from askedbefore.models import scoring
from askedbefore.models.features import HashedTerms
from askedbefore.models.lbfgs import BatchedLbfgs
from askedbefore.models.one_vs_rest import (
    CheckpointConfig,
    Training,
    TrainingPaused,
    fit_one_vs_rest,
)
from askedbefore.models.rankers import Rankers
from askedbefore.operators.splitting import with_weighted_binary_labels
from askedbefore.plans.training import train_rankers, vectorize
from askedbefore.queries.inputs import build_text_datasets
from tests.helpers import assert_results_equal, get_physical_plan, rows

FEATURES = HashedTerms(("the",), num_features=40)
KEYS = ("tag", "id", "answer_id")


@pytest.fixture(scope="module")
def texts(spark, awkward_dir):
    return build_text_datasets(spark, awkward_dir).stored()


@pytest.fixture(scope="module")
def sets(texts):
    return vectorize(texts, FEATURES)


@pytest.fixture(scope="module")
def model(sets):
    return fit_one_vs_rest(sets.train, sets.classes)


def coefficients(fitted_model):
    python_df = fitted_model.classifiers.filter("tag = 'python'")
    return np.array(
        [
            [*weights, intercept]
            for _, weights, intercept in rows(
                python_df, "label", "weights", "intercept"
            )
        ]
    )


def test_batched_lbfgs_converges_on_differently_conditioned_problems():
    curvature = np.array([[1.0, 1, 1], [1, 30, 900], [5, 5, 5]])
    optimum = np.array([[1.0, 2, 3], [-1, 0.5, 2], [0, 0, 0]])
    optimizer = BatchedLbfgs(np.zeros((3, 3)), lambda gradient: gradient, 100, 1e-14)
    eval_counts = np.zeros(3)
    while optimizer.active.any():
        offset = optimizer.trial - optimum
        active = optimizer.active
        eval_counts += active
        optimizer.update(
            (curvature * offset**2 / 2).sum(axis=1)[active],
            (curvature * offset)[active],
        )
    np.testing.assert_allclose(optimizer.point, optimum, atol=1e-5)
    assert eval_counts[2] == 1 < eval_counts[0] < eval_counts[1]


@pytest.mark.parametrize(
    "weights, label", [("balanced", 0), ("balanced", 3), ("none", 2)]
)
def test_classifiers_match_mllib_logistic_regression(sets, weights, label):
    binary_df = with_weighted_binary_labels(sets, label).filter("tag = 'python'")
    scaled_df = (
        IDF(inputCol="vector", outputCol="features")
        .fit(binary_df.filter("split = 'train'"))
        .transform(binary_df)
    )
    estimator = LogisticRegression(
        labelCol="binary_label", regParam=0.1, standardization=False, tol=1e-9
    )
    mllib_model = (
        estimator.setWeightCol("weight") if weights == "balanced" else estimator
    ).fit(scaled_df.filter("split = 'train'"))
    expected = mllib_model.transform(scaled_df).select(
        *KEYS, positive_probability(col("probability"))
    )

    ovr_model = fit_one_vs_rest(
        sets.train, sets.classes, Training(weights=weights, tolerance=1e-8)
    )
    actual = ovr_model.transform(sets.rows.filter("tag = 'python'")).select(
        *KEYS, col("scores")[label]
    )
    np.testing.assert_allclose(
        coefficients(ovr_model)[label],
        [*mllib_model.coefficients, mllib_model.intercept],
        atol=5e-3,
    )
    np.testing.assert_allclose(
        [row[-1] for row in rows(actual)],
        [row[-1] for row in rows(expected)],
        atol=2e-3,
    )


def test_single_class_tag_has_null_weights_and_probability_one(sets, model):
    assert model.num_classes == {"python": 4, "java": 1}
    assert rows(model.classifiers.filter("tag = 'java'"), "intercept", "weights") == [
        (None, None)
    ]
    assert {
        tuple(scores)
        for (scores,) in rows(
            model.transform(sets.test).filter("tag = 'java'"), "scores"
        )
    } == {(1.0,)}


def test_coefficients_are_finite_without_regularization(sets):
    assert np.isfinite(
        coefficients(fit_one_vs_rest(sets.train, sets.classes, Training(penalty=0)))
    ).all()


def test_held_out_rows_do_not_leak_into_training(texts, model):
    modified_df = texts.rows.withColumn(
        "text", when(col("split") == "test", "something else").otherwise(col("text"))
    )
    retrained_model = train_rankers(
        texts.with_rows(modified_df), FEATURES
    ).rankers.model
    np.testing.assert_array_equal(
        retrained_model.scales["python"], model.scales["python"]
    )
    np.testing.assert_allclose(
        coefficients(retrained_model), coefficients(model), atol=1e-4
    )


def test_small_blocks_and_deep_tree_aggregation_preserve_coefficients(
    sets, model, monkeypatch
):
    monkeypatch.setattr(trainer, "MAX_BLOCK_COEFFICIENTS", 3 * 41)
    monkeypatch.setattr(trainer, "MAX_ROWS_PER_TASK", 30)
    monkeypatch.setattr(trainer, "TREE_FAN_IN", 4)
    np.testing.assert_allclose(
        coefficients(fit_one_vs_rest(sets.train, sets.classes)),
        coefficients(model),
        atol=1e-4,
    )


def test_cache_eviction_between_passes_preserves_coefficients(
    spark, sets, model, monkeypatch
):
    summed_losses = trainer._summed_losses

    def evict_cache_and_sum_losses(batches, requests):
        spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
            batches.id(), True
        )
        return summed_losses(batches, requests)

    monkeypatch.setattr(trainer, "_summed_losses", evict_cache_and_sum_losses)
    np.testing.assert_array_equal(
        coefficients(fit_one_vs_rest(sets.train, sets.classes)), coefficients(model)
    )


def test_resumed_training_fits_only_missing_classifiers(
    sets, model, tmp_path, monkeypatch
):
    block_sizes, fit_block = [], trainer._fit_block
    monkeypatch.setattr(
        trainer,
        "_fit_block",
        lambda batches, block, *args: block_sizes.append(len(block))
        or fit_block(batches, block, *args),
    )
    with pytest.raises(TrainingPaused, match="2 of 5"):
        fit_one_vs_rest(
            sets.train,
            sets.classes,
            progress=CheckpointConfig(str(tmp_path), block_size=2, max_blocks=1),
        )
    for _ in range(2):
        resumed_model = fit_one_vs_rest(
            sets.train, sets.classes, progress=CheckpointConfig(str(tmp_path))
        )
    assert block_sizes == [2, 3]
    np.testing.assert_allclose(
        coefficients(resumed_model), coefficients(model), atol=1e-4
    )

    fit_one_vs_rest(
        sets.train, sets.classes, Training(penalty=1), CheckpointConfig(str(tmp_path))
    )
    fit_one_vs_rest(
        sets.train.withColumn("id", col("id") + 1),
        sets.classes,
        progress=CheckpointConfig(str(tmp_path)),
    )
    assert block_sizes == [2, 3, 5, 5]


def test_scoring_avoids_shuffle_and_is_unchanged_above_broadcast_limit(
    sets, model, monkeypatch
):
    baseline_df = model.transform(sets.test)
    assert "Exchange" not in get_physical_plan(baseline_df)
    monkeypatch.setattr(scoring, "MAX_BROADCAST_COEFFICIENTS", 3 * 2 * 41)
    assert rows(model.transform(sets.test)) == rows(baseline_df)


@pytest.mark.parametrize("coefficient_limit", [10**6, 41 * 1700])
def test_top_k_over_many_classes_uses_bounded_batches(
    spark, monkeypatch, coefficient_limit
):
    monkeypatch.setattr(scoring, "MAX_BROADCAST_COEFFICIENTS", coefficient_limit)
    monkeypatch.setattr(scoring, "MAX_BATCH_SCORES", 20_000)
    weights = np.random.default_rng(0).normal(size=(1000, 40)).tolist()
    classifiers = [
        ("python", label, label, 1, 0.0, weights[label % 1000]) for label in range(4000)
    ]
    classifiers = create_local_df(spark, classifiers, scoring.CLASSIFIER_SCHEMA)
    large_model = scoring.OneVsRestModel(
        classifiers, {"python": np.ones(40)}, {"python": 4000}
    )
    questions_df = FEATURES.transform(
        spark.range(0, 60, 1, 1).selectExpr(
            "id", "'python' AS tag", "string(id) AS text"
        )
    )

    top_k_df = large_model.best(questions_df, 6)
    assert "array<double>" not in top_k_df.schema.simpleString()
    assert rows(top_k_df, "id", "place", "label", "probability") == [
        (id_, rank, label, scores[label])
        for id_, scores in rows(large_model.transform(questions_df), "id", "scores")
        for rank, label in enumerate(
            np.argsort(-np.array(scores), kind="stable")[:6], 1
        )
    ]
    batch_sizes = large_model._by_block(
        questions_df,
        lambda keys, scores, _: keys[:1].append_column("size", [scores.size]),
        "size long",
    )
    assert max(rows(batch_sizes[0], "size")) <= (20_000,)


def test_scores_are_independent_of_other_rows_in_batch(spark, model):
    bodies = [
        "topic1word1 common3 topic0word2 topic1word1",
        "<p>TOPIC0WORD2 the topic1word1</p> topic1word1 common3",
        "other",
    ]
    questions_df = spark.range(1500).select(
        "id",
        lit("python").alias("tag"),
        lit(bodies)[(col("id") % 3).cast("int")].alias("text"),
    )
    rankers = Rankers(FEATURES, model)
    scored_rows = rows(rankers.score(questions_df), "scores") + rows(
        rankers.score(questions_df.filter("id = 0")), "scores"
    )
    assert len({tuple(scores) for (scores,) in scored_rows}) == 2


def test_save_load_round_trip_preserves_scores(spark, texts, model, tmp_path):
    rankers = Rankers(FEATURES, model)
    rankers.save(str(tmp_path))
    assert_results_equal(
        Rankers.load(spark, str(tmp_path)).score(texts.test), rankers.score(texts.test)
    )


def test_block_reads_only_rows_for_its_tags(sets, model, tmp_path, monkeypatch):
    recorded_tags, fit_block = [], trainer._fit_block

    def record_tags_and_fit(batches, block, *args):
        recorded_tags.append(
            (
                [row.tag for row in block],
                sorted(set(batches.map(lambda batch: batch[0]).collect())),
            )
        )
        return fit_block(batches, block, *args)

    monkeypatch.setattr(trainer, "_fit_block", record_tags_and_fit)
    blockwise_model = fit_one_vs_rest(
        sets.train, sets.classes, progress=CheckpointConfig(str(tmp_path), block_size=2)
    )
    all_tags = ["java", "python"]
    assert sorted(recorded_tags) == [
        (all_tags, all_tags),
        (["python"], ["python"]),
        (["python", "python"], ["python"]),
    ]
    np.testing.assert_allclose(
        coefficients(blockwise_model), coefficients(model), atol=1e-4
    )


@pytest.mark.parametrize("page", [1, 2])
def test_pagination_yields_each_class_once(sets, monkeypatch, page):
    monkeypatch.setattr(trainer, "CLASSES_PER_PAGE", page)
    assert [
        (row.tag, row.label) for row in trainer._iter_sorted_classes(sets.classes)
    ] == rows(sets.classes, "tag", "label")


def test_number_of_coefficients_collected_per_pass_is_bounded(sets, model, monkeypatch):
    request_sizes = []
    summed_losses = trainer._summed_losses

    def record_size_and_sum_losses(batches, requests):
        request_sizes.append(sum(trial.size for _, trial, *_ in requests.values()))
        return summed_losses(batches, requests)

    monkeypatch.setattr(trainer, "MAX_BLOCK_COEFFICIENTS", 8 * 41)
    monkeypatch.setattr(trainer, "_summed_losses", record_size_and_sum_losses)
    np.testing.assert_allclose(
        coefficients(fit_one_vs_rest(sets.train, sets.classes)),
        coefficients(model),
        atol=1e-4,
    )
    assert max(request_sizes) == 2 * 41
