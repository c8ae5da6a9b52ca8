"""Data quality job that validates the staged tables before a corpus is built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from askedbefore.operators.quality import integrity_failures, integrity_summary
from askedbefore.sources.forum import Forum
from askedbefore.sources.tables import Table


def check_integrity(forum: Forum, output_path: str) -> DataFrame:
    """Write every failing row with the name of the failed check, and return the counts per check."""
    return integrity_summary(
        forum, Table(forum.spark, output_path).replace(integrity_failures(forum)).read()
    )
