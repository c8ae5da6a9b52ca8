"""Exact token counts from a SentencePiece model compiled to a finite-state transducer."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length
from sentencepiece import SentencePieceProcessor

from askedbefore.llm.tasks import (
    ensure_min_partitions,
    map_text_batches,
    broadcast_with_worker_cache,
    utf8_bytes,
)
from askedbefore.llm.transducer import (
    CHUNK_SYMBOLS,
    MAX_PIECE_LETTERS,
    CountingTransducer,
)

SPACE_MARK = "▁"

# Detects unsupported models: any normalization changes this text, and most non-BPE models tokenize it differently.
PROBE_TEXT = "  Ｆull-width ﬁgures,\tunaccountably re-tokenized 1234 times:\r\n𝔘 ciónadoraeinschpfkeit   "


def count_tokens(
    docs: DataFrame, model_path: str, chunk_symbols: int = CHUNK_SYMBOLS
) -> DataFrame:
    """Add ``n_bytes``, the UTF-8 length of ``text``, and ``n_tokens``, its SentencePiece token count.

    Tokens are never materialized. Texts are split into chunks of ``chunk_symbols`` characters, a transducer whose
    transitions emit token counts computes a state map for each chunk, and a prefix scan composes the maps. One long
    text therefore parallelizes as well as many short ones. Counting needs no shuffle, and only the vocabulary is
    broadcast.

    Each row is counted independently, without truncation. Null and empty texts have zero bytes and zero tokens. No
    BOS or EOS token is added, and strings such as ``<s>`` are treated as ordinary text.
    """
    get_transducer = broadcast_with_worker_cache(
        docs.sparkSession, CountingTransducer, load_merge_scores(model_path)
    )

    def count_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            get_transducer().count(
                [marked(text.decode(errors="replace")) for text in texts], chunk_symbols
            )
        )

    count_cols = {
        "n_bytes": length(utf8_bytes()).cast("long"),
        "n_tokens": map_text_batches(count_batch, "long", "text", 2 << 20),
    }
    return ensure_min_partitions(docs).withColumns(count_cols)


def marked(text: str) -> str:
    """Replace spaces with the SentencePiece whitespace marker and prepend one, unless the text is empty."""
    return text and SPACE_MARK + text.replace(" ", SPACE_MARK)


def load_merge_scores(model_path: str) -> dict[str, float]:
    """Load the score of each normal piece. Raises ``ValueError`` for a model that the transducer would miscount."""
    model = SentencePieceProcessor(model_file=model_path)
    ids = range(model.get_piece_size())
    normal_ids = (
        i
        for i in ids
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )
    scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
    is_supported = (
        any(map(model.is_byte, ids))
        and max(map(len, scores)) <= MAX_PIECE_LETTERS
        and set("".join(scores)) <= scores.keys()
        and model.normalize(PROBE_TEXT) == marked(PROBE_TEXT)
        and CountingTransducer(scores, max_states=1000).count([marked(PROBE_TEXT)])[0]
        == len(model.encode(PROBE_TEXT))
    )
    if not is_supported:
        raise ValueError(
            f"{model_path} is not a byte-pair model with byte fallback that leaves its input as it is."
        )
    return scores
