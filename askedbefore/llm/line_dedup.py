"""Incremental line deduplication across documents, backed by LSM-style sorted runs of line hashes."""

from __future__ import annotations

import json
import string
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    isnotnull,
    isnull,
    length,
    lit,
    md5,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from askedbefore.execution import materialize, new_scratch_dir, union_all
from askedbefore.functions.arrays import let
from askedbefore.llm.tasks import ensure_min_partitions, temp_column_name
from askedbefore.sources import files
from askedbefore.sources.buckets import read_bucketed, write_bucketed

MIN_KEY_CHARS = 10
NUM_BATCHES = 3
RUNS_PER_LEVEL = 2


@dataclass(frozen=True)
class LineHashStore:
    """A persistent map from line hash to owning document, stored in ``folder`` as disjoint sorted runs.

    Each run is bucketed and sorted by the 128-bit hash of the line key. Batches are checked against the runs with
    sort-merge anti joins, which avoids shuffling the runs, and new hashes are written as a level 0 run. Once a level
    has ``runs_per_level`` runs, they are compacted into one run at the next level, so n batches leave O(log n) runs.

    The run manifest is committed atomically after each change, so an interrupted job leaves the store unchanged. The
    first batch fixes the number of ``buckets``. The store supports one writer at a time and never deletes files.
    """

    spark: SparkSession
    folder: str
    buckets: int
    runs_per_level: int = RUNS_PER_LEVEL

    def levels(self) -> list[int]:
        """Return the level of each active run, oldest first."""
        return [run["level"] for run in self._state()["runs"]]

    def runs(self) -> list[DataFrame]:
        """Return the active runs, each with ``line_hash`` and ``owner`` columns."""
        return [self._read(run) for run in self._state()["runs"]]

    def add(self, lines: DataFrame) -> None:
        """Idempotently insert a batch from :func:`extract_line_hashes`. The smallest ``doc_id`` owns a new line."""
        self.compact()
        manifest = self._state()
        new_hashes = lines.groupBy("line_hash").agg(F.min("doc_id").alias("owner"))
        for run in manifest["runs"]:
            new_hashes = new_hashes.join(
                self._read(run).hint("merge"), "line_hash", "anti"
            )
        self._publish(manifest, manifest["runs"], new_hashes, level=0)

    def owners(self, lines: DataFrame) -> DataFrame:
        """Return ``line_hash`` and ``owner`` for ``lines``, using sort-merge joins that do not shuffle the runs."""
        lookup_keys = lines.select("line_hash").distinct()
        return union_all(
            run.hint("merge").join(lookup_keys, "line_hash", "semi")
            for run in self.runs()
        )

    def compact(self) -> None:
        """Merge the runs of each full level into a single run at the next level."""
        level = 0
        while level <= max(self.levels(), default=-1):
            manifest = self._state()
            level_runs = [run for run in manifest["runs"] if run["level"] == level]
            if len(level_runs) >= max(2, self.runs_per_level):
                other_runs = [run for run in manifest["runs"] if run not in level_runs]
                self._publish(
                    manifest,
                    other_runs,
                    union_all(self._read(run) for run in level_runs),
                    level + 1,
                )
            level += 1

    def _state(self) -> dict:
        path = files.find_last_glob_match(
            self.spark, files.join(self.folder, "_runs-*.json")
        )
        if path is None:
            return {"version": 0, "buckets": self.buckets, "runs": []}
        return json.loads(files.read_text(self.spark, path))

    def _read(self, run: dict) -> DataFrame:
        return read_bucketed(self.spark, files.join(self.folder, run["name"]))

    def _publish(
        self, manifest: dict, kept: Sequence[dict], rows: DataFrame, level: int
    ) -> None:
        name = f"level-{level}-{uuid.uuid4().hex[:12]}"
        version = manifest["version"] + 1
        write_bucketed(
            rows, files.join(self.folder, name), "line_hash", manifest["buckets"]
        )
        files.publish_text(
            self.spark,
            files.join(self.folder, name, "_draft.json"),
            files.join(self.folder, f"_runs-{version:08d}.json"),
            json.dumps(
                {
                    **manifest,
                    "version": version,
                    "runs": [*kept, {"name": name, "level": level}],
                }
            ),
        )


def dedup_lines(
    docs: DataFrame, min_chars: int = MIN_KEY_CHARS, batches: int = NUM_BATCHES
) -> DataFrame:
    """Drop lines of ``text`` whose key also occurs under a smaller ``doc_id``; add ``n_lines`` and ``n_dropped``.

    Text is split on line feeds. The dedup key is the line with ASCII whitespace trimmed and A-Z lowercased. Lines
    with keys shorter than ``min_chars`` code points are always kept, as are repeats within the owning document. The
    corpus is loaded into a new :class:`LineHashStore` in ascending id order; the number of ``batches`` does not
    affect the result.

    Returns one row per input row. Null or empty text counts as one empty line and is left unchanged. Rows that share
    an id are treated as one document. Rows with a null id are excluded from deduplication and keep their text.
    """
    spark = docs.sparkSession
    lines = materialize(extract_line_hashes(docs, min_chars))
    store = LineHashStore(
        spark,
        new_scratch_dir(spark),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    quantiles = [batch / batches for batch in range(batches)]
    boundaries = sorted(
        set(
            (lines.agg(percentile_approx("doc_id", quantiles, 100)).first()[0] or [])[
                1:
            ]
        )
    )
    remaining = lines
    for boundary in boundaries:
        store.add(remaining.filter(col("doc_id") < boundary))
        remaining = lines.filter(col("doc_id") >= boundary)
    store.add(remaining)
    return _drop_duplicate_lines(docs, lines, union_all(store.runs()))


def dedup_batch(
    docs: DataFrame, store: LineHashStore, min_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """Run :func:`dedup_lines` incrementally: also drop lines seen in earlier batches and add new ones to ``store``."""
    lines = materialize(extract_line_hashes(docs, min_chars))
    store.add(lines)
    return _drop_duplicate_lines(docs, lines, store.owners(lines))


def extract_line_hashes(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``line`` number and ``line_hash`` for each line eligible for deduplication."""
    lines = ensure_min_partitions(
        docs.select("doc_id", "text").filter(isnotnull("doc_id"))
    ).select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        _split_lines().alias("lines"),
    )
    trimmed = btrim("content", lit(string.whitespace))
    dedup_key = translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    return (
        lines.select(
            "doc_id", "text_hash", posexplode("lines").alias("line", "content")
        )
        .filter(length(substring(trimmed, 1, min_chars)) == min_chars)
        .select("doc_id", "text_hash", "line", unhex(md5(dedup_key)).alias("line_hash"))
    )


def _split_lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _drop_duplicate_lines(
    docs: DataFrame, lines: DataFrame, owners: DataFrame
) -> DataFrame:
    # Include the owner in the join key to avoid skew: copies of a frequent line spread across all partitions.
    owned_lines = owners.withColumnRenamed("owner", "doc_id")
    id_col, hash_col, dropped_col = (temp_column_name() for _ in range(3))
    duplicates = (
        lines.join(owned_lines, ["line_hash", "doc_id"], "anti")
        .groupBy(col("doc_id").alias(id_col), col("text_hash").alias(hash_col))
        .agg(collect_set("line").alias(dropped_col))
    )
    joined = docs.join(
        duplicates,
        (col("doc_id") == col(id_col)) & (xxhash64("text") == col(hash_col)),
        "left",
    )

    def rebuild_text(text_lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(text_lines) - 1), dropped_col)
        return array_join(transform(kept_indices, lambda i: text_lines[i]), "\n")

    return joined.withColumns(
        {
            "text": when(isnull(dropped_col), col("text")).otherwise(
                let(_split_lines(), rebuild_text)
            ),
            "n_lines": size(_split_lines()).cast("long"),
            "n_dropped": coalesce(array_size(dropped_col), lit(0)).cast("long"),
        }
    ).drop(id_col, hash_col, dropped_col)
