"""Synthetic data with many classes and a small vocabulary, plus brute-force centroid cosine similarities."""

import numpy as np

from askedbefore.execution import create_local_df
from askedbefore.operators.splitting import ModelDatasets

NUM_CLASSES = 600
WORDS = [f"word{letter}" for letter in "abcdefghijkl"]
ROLES = [("original", "train"), ("duplicate", "train"), ("duplicate", "test")]


def generate_word_counts():
    """Generate counts indexed by role, class and word. The last class duplicates the first; the second has no words."""
    counts = np.random.default_rng(5).multinomial(
        6, np.full(len(WORDS), 1 / len(WORDS)), (len(ROLES), NUM_CLASSES)
    )
    counts[:, -1], counts[:, 1] = counts[:, 0], 0
    return counts


def make_many_class_model_sets(spark):
    """Build model datasets with one row per role and class, using each class label as its answer ID."""
    rows = [
        (
            role * NUM_CLASSES + label,
            "java",
            label,
            label,
            *ROLES[role],
            np.repeat(WORDS, counts).tolist(),
        )
        for role, counts_by_class in enumerate(generate_word_counts())
        for label, counts in enumerate(counts_by_class)
    ]
    key_schema = "tag string, answer_id bigint, label int"
    classes = [("java", n, n, 2, 1) for n in range(NUM_CLASSES)]
    return ModelDatasets(
        create_local_df(
            spark, classes, f"{key_schema}, train_rows bigint, test_rows bigint"
        ),
        create_local_df(
            spark,
            rows,
            f"id bigint, {key_schema}, kind string, split string, terms array<string>",
        ),
    )


def _l2_normalize(vectors):
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-300)


def compute_exact_cosines():
    """Compute cosines by role, true class and candidate class, excluding each training row from its own centroid."""
    counts = generate_word_counts()
    vectors = _l2_normalize(
        counts
        * np.log(
            (2 * NUM_CLASSES + 1) / (np.count_nonzero(counts[:2], axis=(0, 1)) + 1)
        )
    )
    cosines = vectors @ _l2_normalize(vectors[0] + vectors[1]).T
    cosines[:2, range(NUM_CLASSES), range(NUM_CLASSES)] = (vectors[0] * vectors[1]).sum(
        axis=1
    )
    return cosines


def get_true_class_ranks(scores):
    """Return the 1-based rank of each row's true class, where row n belongs to class n."""
    return (
        np.nonzero(
            np.argsort(-scores.round(9), axis=1, kind="stable")
            == np.arange(NUM_CLASSES)[:, None]
        )[1]
        + 1
    )
