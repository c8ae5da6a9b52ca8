"""Test the quality and toxicity classifiers on held-out rows. The low-quality text and 'toxic' words are synthetic."""

import random
import zlib

import numpy as np
import pytest

from askedbefore.execution import create_local_df
from askedbefore.llm import queries
from askedbefore.llm.quality import (
    estimate_prior,
    fit_non_negative_risk,
    train_quality_model,
)
from askedbefore.llm.toxicity import hash_subwords, train_toxicity_model
from tests.helpers import rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    read_sample_rows,
    text,
    write_tables,
)

EDGE_CASE_ROWS = [*enumerate(EDGE_CASE_TEXTS, 10_000), (10_004, "a"), (None, "no id")]


def scores(spark, model, texts):
    docs = make_documents_df(spark, enumerate(texts))
    return [score for _, score in rows(docs.select("doc_id", model.score()))]


def junk(seed):
    words = generate_words(seed, 60)
    return [
        " | ".join(words),
        "$$$ ".join(words),
        " ".join(words).upper(),
        " ".join(sorted(words[:6] * 10)),
    ][seed % 4]


def generate_toxic_text(seed):
    words = generate_words(seed, 100)
    words[seed % 100] = "grumblox" + random.Random(seed).choice(["", "es", "er", "ing"])
    return " ".join(words)


@pytest.mark.parametrize("prior", [0.3, 0.85])
def test_recovers_prior_and_classes_without_negative_labels(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(6000) < prior
    positive = rng.normal(2, 1, (4000, 2))
    unlabelled = rng.normal(np.where(is_positive, 2, -2)[:, None], 1, (6000, 2))
    estimated_prior = estimate_prior(positive, unlabelled)
    *weights, bias = fit_non_negative_risk(positive, unlabelled, estimated_prior)
    assert estimated_prior == pytest.approx(prior, abs=0.03)
    assert ((unlabelled @ weights + bias > 0) == is_positive).mean() > 0.98


def test_negative_class_risk_is_non_negative():
    rng = np.random.default_rng(0)
    positive, unlabelled = rng.normal(size=(2, 40, 200))
    *weights, bias = fit_non_negative_risk(positive, unlabelled, 0.5)
    positive_loss, unlabelled_loss = (
        np.logaddexp(0, x @ weights + bias).mean() for x in (positive, unlabelled)
    )
    assert unlabelled_loss - 0.5 * positive_loss > -0.05


def test_rejects_unseen_low_quality_text_and_scores_edge_cases(spark):
    corpus = [(n, junk(n) if n % 5 == 0 else text(n, 20 + n % 90)) for n in range(700)]
    docs = make_documents_df(
        spark, [*corpus, *corpus[:9], *EDGE_CASE_ROWS], ["side", "row", "score"]
    )
    model = train_quality_model(
        docs, docs.filter("doc_id % 5 IN (1, 2) AND doc_id < 700"), max_rows=600
    )
    assert model.prior == pytest.approx(0.8, abs=0.08)
    good_texts = [text(n, count) for n, count in enumerate([15, 80, 400, 50_000], 1000)]
    bad_texts = [
        *map(junk, range(1000, 1008)),
        f"{text(1, 2000)} {' '.join([junk(0)] * 900)}",
    ]
    assert rows(
        model.keep(make_documents_df(spark, enumerate(good_texts + bad_texts)), 0.3)
    ) == list(enumerate(good_texts))
    edge_case_scores = scores(spark, model, EDGE_CASE_TEXTS)
    assert edge_case_scores[:4] == [0.0] * 4 and all(
        0 <= score <= 1 for score in edge_case_scores
    )


def test_subwords_do_not_cross_word_or_text_boundaries():
    def get_buckets(*texts):
        return sorted(
            np.concatenate([hashes for _, hashes in hash_subwords(texts)]).tolist()
        )

    assert get_buckets(b"Ab, cdef") == get_buckets(b"cdef", b"", b"ab")
    assert len(get_buckets(b"cdef")) == 4 + 3 + 2 + 1
    assert get_buckets(b"") == []


def test_detects_toxicity_in_misspellings_and_at_end_of_long_text(spark):
    corpus = [
        (n, generate_toxic_text(n) if n % 6 == 0 else text(n, 100)) for n in range(400)
    ]
    label_rows = [(n, int(n % 6 == 0)) for n in range(400)] + [
        (0, 0),
        (10_000, 0),
        (10_001, None),
        (None, 1),
        (777, 1),
    ]
    labels = create_local_df(spark, label_rows, "doc_id long, toxic int")
    model = train_toxicity_model(
        make_documents_df(spark, [*corpus, *EDGE_CASE_ROWS], ["toxic", "bag"]), labels
    )
    misspelled_texts = [
        f"{text(1, 50)} {word}"
        for word in ("GRUMBLOXISH!", "grumbl0x", "grrumblox", "grumbloks")
    ]
    assert (
        min(
            scores(
                spark, model, [*misspelled_texts, text(2, 60_000) + " grumblox" * 400]
            )
        )
        > 0.5
    )
    assert (
        0
        <= max(scores(spark, model, [*EDGE_CASE_TEXTS, text(1, 50), text(2, 60_000)]))
        < 0.5
    )


def test_handles_empty_or_single_class_training_data(spark):
    empty_df = make_documents_df(spark, [])
    labels = create_local_df(spark, [(1, 0)], "doc_id long, toxic int")
    assert scores(spark, train_quality_model(empty_df, empty_df), ["words", None]) == [
        0.5,
        0.0,
    ]
    assert scores(spark, train_toxicity_model(empty_df, labels), ["words", None]) == [
        0.0,
        0.0,
    ]
    assert (
        scores(
            spark,
            train_toxicity_model(make_documents_df(spark, [(1, "fine")]), labels),
            ["words"],
        )[0]
        < 0.01
    )


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, data_dir, tmp_path, query, label
):
    labels = dict(read_sample_rows(data_dir, "labels", ("doc_id", label)))
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    result = rows(query(spark, data_dir))
    assert {
        doc_id for doc_id, is_held_out, *_ in result if is_held_out
    } & labels.keys() == held_out
    assert (
        np.mean(
            [
                predicted == labels[doc_id]
                for doc_id, *_, predicted in result
                if doc_id in held_out
            ]
        )
        > 0.96
    )

    flipped_labels = [
        (doc_id, value ^ (doc_id in held_out)) for doc_id, value in labels.items()
    ]
    tables = {
        "documents": (DOCUMENT_SCHEMA, read_sample_rows(data_dir)[::-1]),
        "labels": (f"doc_id long, {label} int", flipped_labels),
    }
    assert rows(query(spark, write_tables(tmp_path, **tables))) == [
        pytest.approx(row) for row in result
    ]
