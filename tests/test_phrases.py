"""Tests that phrase learning and lookup do not broadcast data that grows with the corpus."""

from askedbefore.execution import create_local_df
from askedbefore.models.phrases import learn_phrases
from askedbefore.operators.vocabulary import find_collocations
from tests.helpers import get_physical_plan, rows


def test_phrase_lookup_avoids_broadcast_joins(spark, tmp_path):
    texts = [
        (n, "java", text)
        for n, text in enumerate(["null pointer"] * 3 + ["stack trace"])
    ]
    texts = create_local_df(spark, texts, "id bigint, tag string, text string")
    phrases_df = learn_phrases(texts, str(tmp_path), ["the"]).with_phrases(texts)
    assert rows(phrases_df, "id", "phrases") == [
        *((n, ["null pointer"]) for n in range(3)),
        (3, []),
    ]
    assert "Broadcast" not in get_physical_plan(phrases_df)


def test_collocation_term_totals_use_sort_merge_joins(spark):
    documents = [(["java"], ["null", "pointer"])] * 3
    collocations_df = find_collocations(
        create_local_df(spark, documents, "tag_list array<string>, terms array<string>")
    )
    assert get_physical_plan(collocations_df).count("SortMergeJoin Inner") == 2
