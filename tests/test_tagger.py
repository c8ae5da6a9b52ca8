"""Test that POS tagging avoids a per-token shuffle and gives the same results regardless of the broadcast limit."""

from askedbefore.execution import create_local_df
from askedbefore.models.tagger import PosTagger
from askedbefore.operators import lexicon
from tests.helpers import count_shuffled_and_written_records, rows


def test_shuffles_only_rare_word_tokens(spark, monkeypatch):
    tokens = [
        {"word": word, "pos": pos}
        for word, pos in [("the", "DET"), ("code", "NOUN"), ("fails", "VERB")]
    ]
    tagger = PosTagger.fit(
        create_local_df(
            spark, [(tokens,)] * 9, "tokens array<struct<word: string, pos: string>>"
        )
    )
    words = ["The", "code", "fails"] * 100
    pos_tags = ["DET", "NOUN", "VERB"] * 100
    texts_df = create_local_df(
        spark, enumerate([None, [], *[words] * 20]), "id bigint, words array<string>"
    )
    tagged_rows, record_count = count_shuffled_and_written_records(
        spark, lambda: rows(tagger.tag(texts_df))
    )
    assert tagged_rows == [
        (0, [], []),
        (1, [], []),
        *((n, words, pos_tags) for n in range(2, 22)),
    ]
    assert record_count < 600
    monkeypatch.setattr(lexicon, "MAX_BROADCAST_VALUES", 5)
    assert rows(tagger.tag(texts_df)) == tagged_rows
