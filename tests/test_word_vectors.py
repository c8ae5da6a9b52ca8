"""Test that mean word vectors are computed within each text's partition, using a synthetic vocabulary."""

import numpy as np
from pyspark.ml.functions import vector_to_array

from askedbefore.execution import create_local_df
from askedbefore.models.word_vectors import MeanWordVectors
from askedbefore.operators import lexicon
from askedbefore.sources.tables import Table
from tests.helpers import count_shuffled_and_written_records, rows


def test_computes_exact_means_and_shuffles_only_rare_word_tokens(
    spark, tmp_path, monkeypatch, as_if_large
):
    vectors_df = create_local_df(
        spark,
        [("zorp", [1.0, 2.0]), ("blim", [4.0, -1.0])],
        "term string, vector array<float>",
    )
    vectorizer = MeanWordVectors(
        Table(spark, str(tmp_path)).replace(vectors_df).folder, 1, 2, ["the"]
    )
    texts_df = create_local_df(
        spark,
        enumerate([None, "zorp blim zorp quax " * 500, "quax", ""]),
        "id bigint, text string",
    )

    def compute_means():
        return [
            mean
            for _, mean in rows(
                vectorizer.transform(texts_df).select("id", vector_to_array("vector"))
            )
        ]

    means, record_count = count_shuffled_and_written_records(spark, compute_means)
    np.testing.assert_array_equal(means, [[0, 0], [2, 1], [0, 0], [0, 0]])
    assert record_count < 200
    monkeypatch.setattr(lexicon, "MAX_BROADCAST_VALUES", 4)
    assert compute_means() == means
