"""Publish the corpus as two plain Parquet datasets, ``originals`` and ``duplicates``, partitioned by tag.

Each dataset has a stable path from which any Parquet reader gets exactly the current rows. Each file holds one range
of question ids, so a refresh rewrites only the affected ranges. Files are fully written under ``_staged`` and then
moved into place. Superseded files are archived under ``_replaced``; nothing is deleted.

A range's old files are moved out before its new files are moved in. An interrupted job can therefore leave rows
missing, but never stale, duplicated or partially written. The next refresh detects the missing rows and inserts them.
"""

from __future__ import annotations

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Collection
from dataclasses import asdict, dataclass
from urllib.parse import unquote

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from askedbefore.execution import (
    collect_at_most,
    estimate_size_bytes,
    create_local_df,
    union_all,
)
from askedbefore.operators.changes import apply_corpus_changes
from askedbefore.operators.corpus import (
    PAIR_COLUMNS,
    PAIR_SCHEMA,
    CorpusRules,
    build_labelled_pairs,
    project_pairs,
)
from askedbefore.sources import files
from askedbefore.sources.forum import Forum
from askedbefore.sources.tables import write_partitioned_parquet

DATASETS = {"original": "originals", "duplicate": "duplicates"}
QUESTION_BYTES_PER_RANGE = 4 * 2**30
MIN_RANGES = 4
MAX_PARTITIONS = 1_000_000

# A refresh replaces whole partitions, each identified by kind, tag and id range.
PARTITION_COLUMNS = ["kind", "tag", "range"]
PartitionKey = tuple[str, str, int]


@dataclass(frozen=True)
class PublishedCorpus:
    """The two published datasets under ``folder``. Concurrent writers are not supported."""

    spark: SparkSession
    folder: str

    def path(self, kind: str) -> str:
        """Return the stable path of the 'original' or 'duplicate' dataset."""
        return files.join(self.folder, DATASETS[kind])

    def exists(self) -> bool:
        """Return whether a publish to this directory has started, even if it has not completed."""
        return self._layout_path() is not None

    def rules(self) -> CorpusRules:
        """Return the configuration used to build the pairs."""
        return CorpusRules(**self._layout()["rules"])

    def read(self) -> DataFrame:
        """Read the current pairs from both datasets."""
        reader = self.spark.read.schema(PAIR_SCHEMA)
        return union_all(
            reader.parquet(self.path(kind)).select(
                lit(kind).alias("kind"), *PAIR_COLUMNS
            )
            for kind in DATASETS
        )

    def publish(
        self, forum: Forum, config: CorpusRules = CorpusRules()
    ) -> PublishedCorpus:
        """Overwrite both datasets with the pairs built from ``forum``. Fail if the directory holds unrelated output."""
        if files.is_file_or_nonempty_dir(self.spark, self.folder) and not self.exists():
            raise FileExistsError(f"{self.folder} already holds other output.")
        num_ranges = max(
            MIN_RANGES,
            math.ceil(estimate_size_bytes(forum.questions) / QUESTION_BYTES_PER_RANGE),
        )
        quantiles = [index / num_ranges for index in range(1, num_ranges)]
        boundaries = forum.questions.agg(
            percentile_approx(col("id").cast("double"), quantiles)
        ).first()[0] or [0.0]
        version = self._layout()["version"] + 1 if self.exists() else 1
        layout = {
            "version": version,
            "rules": asdict(config),
            "cuts": sorted(set(boundaries)),
        }
        temp_path = files.join(self.folder, "_staged", f"{uuid.uuid4().hex}.json")
        name = f"_layout-{version:08d}.json"
        files.publish_text(
            self.spark, temp_path, files.join(self.folder, name), json.dumps(layout)
        )
        self._exchange(build_labelled_pairs(forum, config), self._current_files())
        return self

    def apply(self, changes: DataFrame) -> None:
        """Apply the inserts, updates and deletes in ``changes``, rewriting only the affected partitions."""
        rows = collect_at_most(
            self._with_range(changes).select(PARTITION_COLUMNS).distinct(),
            MAX_PARTITIONS,
            "sections",
        )
        affected_partitions = set(map(tuple, rows))
        current_files = self._current_files()
        if not affected_partitions:
            return
        existing_dfs = [project_pairs(changes).limit(0)]
        for kind in DATASETS:
            if paths := [
                path
                for partition in affected_partitions
                if partition[0] == kind
                for path in current_files[partition]
            ]:
                reader = self.spark.read.schema(PAIR_SCHEMA).option(
                    "basePath", self.path(kind)
                )
                existing_dfs.append(
                    reader.parquet(*paths).withColumn("kind", lit(kind))
                )
        self._exchange(
            apply_corpus_changes(union_all(existing_dfs), changes), affected_partitions
        )

    def _exchange(self, pairs: DataFrame, partitions: Collection[PartitionKey]) -> None:
        """Replace ``partitions`` with ``pairs``, staging the new files and archiving the old ones."""
        write_id = uuid.uuid4().hex[:12]
        staging_dir, archive_dir = (
            files.join(self.folder, name, write_id) for name in ("_staged", "_replaced")
        )
        self._ensure_readable(staging_dir)
        write_partitioned_parquet(
            self._with_range(pairs).hint("rebalance", *PARTITION_COLUMNS),
            files.join(staging_dir, "pairs"),
            PARTITION_COLUMNS,
        )
        old_files = self._current_files()
        new_files = defaultdict(list)
        for path in files.matches(
            self.spark, files.join(staging_dir, "pairs/*/*/*/*.parquet")
        ):
            kind, tag, range_id = (
                unquote(dir_name.partition("=")[2])
                for dir_name in path.split("/")[-4:-1]
            )
            new_files[kind, tag, int(range_id)].append(path)
        for partition in sorted({*partitions, *new_files}):
            kind, _, range_id = partition
            for path in old_files[partition]:
                files.move(
                    self.spark, path, files.join(archive_dir, *path.split("/")[-3:])
                )
            for index, path in enumerate(new_files[partition]):
                name = f"range-{range_id:06d}-{write_id}-{index}.parquet"
                files.move(
                    self.spark,
                    path,
                    files.join(self.path(kind), path.split("/")[-3], name),
                )

    def _ensure_readable(self, staging_dir: str) -> None:
        """Ensure each dataset has an empty Parquet file, so readers can infer the schema even if there are no pairs."""
        for kind in DATASETS:
            if not files.matches(
                self.spark, files.join(self.path(kind), "*", "schema.parquet")
            ):
                temp_dir = files.join(staging_dir, kind)
                tag = min(self.rules().tags, default="none")
                create_local_df(self.spark, [], PAIR_SCHEMA).drop("tag").write.parquet(
                    temp_dir
                )
                escaped_tag = self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(
                    tag
                )
                schema_file = files.find_last_glob_match(
                    self.spark, files.join(temp_dir, "*.parquet")
                )
                files.move(
                    self.spark,
                    schema_file,
                    files.join(self.path(kind), f"tag={escaped_tag}", "schema.parquet"),
                )

    def _current_files(self) -> dict[PartitionKey, list[str]]:
        files_by_partition = defaultdict(list)
        for kind in DATASETS:
            for path in files.matches(
                self.spark, files.join(self.path(kind), "tag=*", "range-*.parquet")
            ):
                *_, tag_dir, name = path.split("/")
                files_by_partition[
                    kind, unquote(tag_dir.removeprefix("tag=")), int(name.split("-")[1])
                ].append(path)
        return files_by_partition

    def _with_range(self, pairs: DataFrame) -> DataFrame:
        bucketizer = Bucketizer(
            splits=[-math.inf, *self._layout()["cuts"], math.inf],
            inputCol="id",
            outputCol="range",
        )
        return bucketizer.transform(pairs).withColumn("range", col("range").cast("int"))

    def _layout_path(self) -> str | None:
        return files.find_last_glob_match(
            self.spark, files.join(self.folder, "_layout-*.json")
        )

    def _layout(self) -> dict:
        return json.loads(files.read_text(self.spark, self._layout_path()))
