"""Tests for exact counts and held-out accuracy of the phrase and neural rankers, retraining and the POS tagger."""

import hashlib
import math
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from askedbefore.models.tagger import viterbi_decode
from askedbefore.queries import rankers, refresh_sql, text, text_sql
from askedbefore.queries.inputs_sql import DATASET_CTES
from askedbefore.sources.forum import table_path
from tests import samples
from tests.helpers import rows, run_queries, run_sql

QUERIES = [
    rankers.retrain_on_export,
    rankers.phrase_feature_ranker,
    rankers.neural_ranker,
    text.learn_parts_of_speech,
]


@pytest.fixture(scope="module")
def on_sample(spark, data_dir):
    return run_queries(spark, data_dir, QUERIES)


@pytest.fixture(scope="module")
def model_rows(data_dir):
    return rows(
        run_sql(
            data_dir,
            f"WITH {DATASET_CTES} SELECT tag, id, answer_id, label, split, terms FROM model_rows",
        )
    )


def test_phrases_are_learned_only_from_training_rows(on_sample, model_rows):
    for (
        tag,
        class_count,
        train_count,
        test_count,
        phrase_count,
        covered_count,
        *ranks,
    ) in rows(on_sample(rankers.phrase_feature_ranker)):
        train, test = (
            [row[5] for row in model_rows if (row[0], row[4]) == (tag, split)]
            for split in ("train", "test")
        )
        bigrams = [bigram for terms in train for bigram in pairwise(terms)]
        first_term_counts, second_term_counts = map(Counter, zip(*bigrams))
        phrases = {
            (a, b)
            for (a, b), n in Counter(bigrams).items()
            if n >= 3
            and n * len(bigrams) > first_term_counts[a] * second_term_counts[b]
        }
        assert (train_count, test_count, phrase_count) == (
            len(train),
            len(test),
            len(phrases),
        )
        assert covered_count == sum(
            not phrases.isdisjoint(pairwise(terms)) for terms in test
        )
        assert all(1 <= rank < (class_count + 1) / 2 for rank in ranks)


def test_neural_ranker_outperforms_class_frequency_baseline(on_sample, model_rows):
    predictions = rows(on_sample(rankers.neural_ranker))
    assert [row[:4] for row in predictions] == [
        row[:4] for row in model_rows if row[4] == "test"
    ]
    rank_gain_by_tag = defaultdict(int)
    for tag, _, _, label, probabilities, rank in predictions:
        assert math.isclose(sum(probabilities), 1)
        assert (
            rank
            == list(np.argsort(-np.array(probabilities), kind="stable")).index(label)
            + 1
        )
        rank_gain_by_tag[tag] += label + 1 - rank
    assert min(rank_gain_by_tag.values()) > 0


def test_old_and_new_rankers_are_compared_on_shared_holdout(on_sample, data_dir):
    expected_sql = f"""
    WITH pairs AS (
        SELECT *, max(id) FILTER (kind = 'original') OVER (PARTITION BY edition, tag, answer_id) AS original_id,
            percent_rank() OVER (PARTITION BY edition, kind, tag, answer_id ORDER BY md5('42:' || id)) < 0.75 AS trains
        FROM ({refresh_sql.CORPUS_VERSIONS})
    ), kept AS (
        SELECT *, count(*) FILTER (trains) OVER (PARTITION BY edition, tag, answer_id) AS n FROM pairs QUALIFY n > 20
    ), earlier AS (SELECT DISTINCT tag, original_id, answer_id, n FROM kept WHERE edition = 1),
    later AS (
        SELECT tag, original_id, answer_id, n, count(*) FILTER (NOT trains AND seen IS NULL) AS unseen
        FROM kept LEFT JOIN (SELECT DISTINCT tag, id, 1 AS seen FROM kept WHERE edition = 1 AND trains) USING (tag, id)
        WHERE edition = 2 GROUP BY ALL
    )
    SELECT tag, original_id, earlier.answer_id AS a, earlier.n AS b, later.answer_id AS c, later.n AS d,
        CASE WHEN b + d > 0 THEN unseen ELSE 0 END
    FROM earlier FULL JOIN later USING (tag, original_id)
    """
    comparison_rows = rows(on_sample(rankers.retrain_on_export))
    assert [row[:7] for row in comparison_rows] == rows(run_sql(data_dir, expected_sql))
    for tag in {row[0] for row in comparison_rows}:
        weights, *ranks_by_model = zip(
            *(row[6:] for row in comparison_rows if row[0] == tag and row[6])
        )
        assert all(
            np.average(ranks, weights=weights) < (len(weights) + 1) / 2
            for ranks in ranks_by_model
        )


def test_pos_tagger_outperforms_most_frequent_tag_baseline(on_sample, data_dir):
    pos_counts_by_word = defaultdict(Counter)
    held_out = {}
    for row in pq.read_table(table_path(data_dir, "annotated_sentences")).to_pylist():
        tokens = [
            (token["word"], token["pos"])
            for token in row["tokens"] or []
            if token and token["word"] is not None
        ]
        if hashlib.md5(f"42:{row['sentence_id']}".encode()).hexdigest() >= "c":
            held_out[row["sentence_id"]] = tokens
        else:
            for word, pos in tokens:
                pos_counts_by_word[word.lower()][pos] += pos is not None
    tagged_rows = rows(on_sample(text.learn_parts_of_speech))
    sentences = {
        id_: (words, pos_tags)
        for source, id_, words, pos_tags in tagged_rows
        if source == "sentence"
    }
    assert {id_: words for id_, (words, _) in sentences.items()} == {
        id_: [word for word, _ in tokens] for id_, tokens in held_out.items()
    }
    predictions = [
        (*token, predicted_pos)
        for id_, tokens in held_out.items()
        for token, predicted_pos in zip(tokens, sentences[id_][1])
    ]
    most_frequent_pos = {
        word: max(pos_counts, key=pos_counts.get)
        for word, pos_counts in pos_counts_by_word.items()
    }
    baseline_correct = sum(
        pos == most_frequent_pos.get(word.lower(), "NOUN")
        for word, pos, _ in predictions
    )
    assert sum(pos == predicted_pos for _, pos, predicted_pos in predictions) > max(
        baseline_correct, 0.93 * len(predictions)
    )
    token_counts = [
        (id_, len(pos_tags))
        for source, id_, _, pos_tags in tagged_rows
        if source == "body"
    ]
    assert token_counts == rows(
        run_sql(data_dir, text_sql.SENTENCE_FEATURES), "id", "token_count"
    )


def test_viterbi_decode_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 4, 4, 5, 10])
    emissions = rng.normal(size=(10, 3))
    transitions = rng.normal(size=(4, 3))
    expected = []
    for start, end in pairwise(offsets):
        paths = [list(path) for path in product(range(3), repeat=end - start)]
        scores = [
            emissions[range(start, end), path].sum()
            + sum(transitions[tag_pair] for tag_pair in pairwise([-1, *path]))
            for path in paths
        ]
        expected += paths[np.argmax(scores)]
    assert viterbi_decode(emissions, offsets, transitions).tolist() == expected


def test_models_handle_empty_training_data(spark, tmp_path):
    get_result = run_queries(
        spark,
        samples.write_tables(tmp_path, {"prose_bodies": [(1, "Hi!"), (2, None)]}),
        QUERIES,
    )
    assert rows(get_result(text.learn_parts_of_speech)) == [
        ("body", 1, ["Hi", "!"], ["X", "X"]),
        ("body", 2, [], []),
    ]
    assert [row[1:] for row in rows(get_result(rankers.phrase_feature_ranker))] == [
        (0, 0, 0, 0, 0, None, None)
    ] * 3
    assert (
        rows(get_result(rankers.neural_ranker))
        == rows(get_result(rankers.retrain_on_export))
        == []
    )
