"""Read text files in parallel while preserving line order."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    decode,
    desc,
    last,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    when,
)

from askedbefore.execution import materialize
from askedbefore.operators.skew import first_per_group

IDS_PER_BLOCK = 2**44


def read_numbered_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    encoding: str = "UTF-8",
    min_file_bytes: int = 0,
    separator: str = "\n",
    run_bytes: int | None = None,
) -> DataFrame:
    """Return ``(file_name, split, line_id, line_text)`` for every line, preserving carriage returns.

    ``line_id`` increases within each file and across files in name order, but is not consecutive. ``split`` is the
    byte offset of the input split that one task read. Only one row per split is sorted; the lines themselves are not.
    If ``run_bytes`` is set, each row is a chunk of whole lines of about that size, joined by ``separator``.
    """
    raw_lines = (
        spark.read.option("lineSep", separator)
        .text(paths if isinstance(paths, str) else list(paths))
        .filter(col("_metadata.file_size") >= min_file_bytes)
        .select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            decode_bytes(col("value"), encoding).alias("line_text"),
        )
    )
    if run_bytes:
        raw_lines = _concat_adjacent_lines(raw_lines, run_bytes, separator)
    lines = materialize(
        raw_lines.withColumn("read_order", monotonically_increasing_id())
    )
    offsets = materialize(_compute_split_offsets(lines))
    return lines.join(offsets, ["file_name", "split"]).select(
        "file_name",
        "split",
        (col("read_order") + col("offset")).alias("line_id"),
        "line_text",
    )


def _concat_adjacent_lines(
    lines: DataFrame, run_bytes: int, separator: str
) -> DataFrame:
    """Concatenate adjacent lines of each split into chunks of about ``run_bytes``, without a shuffle."""

    def concat_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_names = batch["file_name"]
            texts = batch["line_text"]
            chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy() + 1) // run_bytes
            is_boundary = pc.not_equal(file_names[1:], file_names[:-1]).to_numpy(
                zero_copy_only=False
            )
            is_boundary = (
                is_boundary
                | (np.diff(batch["split"].to_numpy()) != 0)
                | (np.diff(chunk_ids) != 0)
            )
            offsets = np.flatnonzero(
                np.concatenate([[True], is_boundary, [True]])
            ).astype(np.int32)
            chunks = pc.binary_join(
                pa.ListArray.from_arrays(offsets, texts),
                pa.scalar(separator, texts.type),
            )
            yield batch.drop_columns("line_text").take(offsets[:-1]).append_column(
                "line_text", chunks
            )

    return lines.mapInArrow(
        concat_lines, "file_name string, split bigint, line_text string"
    )


def with_multiline_state(
    lines: DataFrame, from_outside: Column, from_inside: Column
) -> DataFrame:
    """Add an ``inside`` column flagging lines that start within a multiline section, such as a quoted field.

    ``from_outside`` and ``from_inside`` indicate whether a line ends inside a section when it starts outside or inside
    one, respectively. Each line, and therefore any sequence of lines, sets, toggles or preserves the state. These
    transitions are composed within each split and then across splits, so no task needs more than one split's lines.
    """
    split_keys = ["file_name", "split"]
    transitions = lines.withColumns(
        {
            "ends_inside": from_outside.cast("int"),
            "stays_inside": from_inside.cast("int"),
        }
    )
    resets_state = col("ends_inside") == col("stays_inside")
    transitions = transitions.withColumns(
        {"reset": when(resets_state, 0), "flips": col("ends_inside")}
    )

    # A split's transition depends only on the few lines that can change the state, but every split still needs a row.
    state_changes = transitions.filter(
        (col("ends_inside") == 1) | (col("stays_inside") == 0)
    )
    cumulative = _accumulate_state_transitions(
        state_changes.select(*split_keys, "line_id", "reset", "flips"),
        split_keys,
        "line_id",
        Window.currentRow,
    )
    per_split = (
        lines.select(*split_keys)
        .distinct()
        .join(
            first_per_group(cumulative, split_keys, [desc("line_id")]),
            split_keys,
            "left",
        )
    )
    initial_states = _accumulate_state_transitions(
        per_split.fillna(0, "flips"), ["file_name"], "split", -1
    ).select(*split_keys, _state(lit(0)))
    preceding = _accumulate_state_transitions(
        transitions, split_keys, "line_id", -1
    ).join(initial_states.toDF(*split_keys, "entry"), split_keys)
    return preceding.select(*lines.columns, (_state(col("entry")) == 1).alias("inside"))


def _accumulate_state_transitions(
    transitions: DataFrame, partition_by: Sequence[str], order_by: str, frame_end: int
) -> DataFrame:
    """Replace ``reset`` and ``flips`` with the cumulative transition of the window partition up to ``frame_end``."""
    window = Window.partitionBy(*partition_by).orderBy(order_by)
    preceding_flips = F.sum("flips").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("flips")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, frame_end)
    return transitions.withColumn("reset", col("reset") - preceding_flips).withColumns(
        {
            "reset": last("reset", ignorenulls=True).over(cumulative_window),
            "flips": coalesce(F.sum("flips").over(cumulative_window), lit(0)),
        }
    )


def _state(initial_state: Column) -> Column:
    return pmod(coalesce("reset", initial_state) + col("flips"), 2)


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute each split's offset from ``read_order`` to ``line_id``. Each range partition has its own block of ids."""
    splits = (
        lines.groupBy("file_name", "split")
        .agg(count("*").alias("lines"), F.max("read_order").alias("last"))
        .repartitionByRange("file_name", "split")
        .withColumn("block", spark_partition_id().cast("bigint"))
    )
    running_line_count = F.sum("lines").over(
        Window.partitionBy("block").orderBy("file_name", "split")
    )
    last_line_id = col("block") * IDS_PER_BLOCK + running_line_count
    return splits.select(
        "file_name", "split", (last_line_id - col("last")).alias("offset")
    )


def decode_bytes(raw: Column, encoding: str) -> Column:
    """Decode raw bytes to text. For UTF-8, invalid byte sequences become the Unicode replacement character."""
    return (
        make_valid_utf8(raw.cast("string"))
        if encoding == "UTF-8"
        else decode(raw.cast("binary"), encoding)
    )
