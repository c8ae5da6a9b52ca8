"""Test the pipeline on a synthetic corpus with one injected case per stage."""

import corpus_pipeline
from askedbefore.execution import materialize
from askedbefore.llm.inputs import read_table
from tests.helpers import rows
from tests.llm.corpora import generate_words, text, write_tables

SCHEMA = (
    "source string, doc_id long, text string, n_chars long, n_hit string, row string"
)


def write_corpus_tables(folder, corpus, labels=(), benchmark=()):
    documents = [
        (None, doc_id, content, len(content or ""), "clash", "clash")
        for doc_id, content in corpus
    ]
    return write_tables(
        folder,
        documents=(SCHEMA, documents),
        labels=("doc_id long, quality int", labels),
        benchmark=("item_id long, text string", benchmark),
    )


def test_each_stage_handles_injected_case_and_preserves_clean_documents(
    spark, tmp_path
):
    clean = {n: f"{text(n, 60)}\n{text(n + 1000, 60)}" for n in range(300)}
    low_quality = {n: " | ".join(generate_words(n, 80)) for n in range(300, 340)} | {
        340: None,
        341: "",
    }
    injected = {
        400: clean[1],
        401: f"{text(401, 90)}\n{text(2, 60)}",
        402: clean[3].replace("\n", " ka "),
        403: f"{text(403, 50)} {text(9000, 12)}\n{text(404, 50)}",
    }
    corpus = [*{**clean, **low_quality, **injected}.items(), (5, clean[5])]
    sf_dir = write_corpus_tables(
        tmp_path,
        corpus,
        [(n, 1) for n in range(200)] + [(None, None)],
        [(0, text(9000, 30))],
    )

    after_line_dedup = {
        **clean,
        401: text(401, 90),
        402: injected[402],
        403: injected[403],
    }
    expected_by_stage = [
        [*clean.items(), *injected.items(), (5, clean[5])],
        [*after_line_dedup.items(), (5, clean[5])],
        [row for row in after_line_dedup.items() if row[0] != 402],
        [row for row in after_line_dedup.items() if row[0] < 402],
    ]
    docs = input_df = read_table(spark, sf_dir, "documents")
    for (_, stage), expected_rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = materialize(stage(spark, docs, sf_dir))
        assert docs.dtypes == input_df.dtypes
        assert rows(docs) == [
            (None, n, content, len(content), "clash", "clash")
            for n, content in sorted(expected_rows)
        ]
    packed = corpus_pipeline.pack_documents(spark, docs, sf_dir)
    assert rows(packed.dropna(), "doc_id") == rows(docs, "doc_id")


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus_tables(tmp_path, []))) == []
