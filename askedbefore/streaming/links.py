"""Streaming jobs that process incoming post links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from askedbefore.execution import cached
from askedbefore.operators.corpus import filter_duplicate_links
from askedbefore.sources import files, xml_dumps
from askedbefore.sources.export import LINK_DUMP, filter_dump_lines, get_latest_records
from askedbefore.sources.forum import with_parsed_date
from askedbefore.sources.records import rejected
from askedbefore.sources.tables import Table
from askedbefore.streaming.runtime import (
    append_batch_idempotently,
    for_each_batch,
    start,
)

SECONDS_PER_DAY = 86_400
QUICK_DUPLICATE_SCHEMA = "link_id bigint, id bigint, original_id bigint, asked_at timestamp, linked_at timestamp, delay_seconds bigint"


def link_table(spark: SparkSession, folder: str) -> Table:
    """Return the output table of :func:`follow_link_dump`: one row per link ID, with its source ``line_id``."""
    return Table(spark, files.join(folder, "post_links"))


def follow_link_dump(
    xml_lines: DataFrame,
    staged_links: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Seed the table from ``staged_links``, then upsert streamed lines, keeping the highest ``line_id`` per link ID."""
    table = link_table(xml_lines.sparkSession, folder)
    quarantine = Table(xml_lines.sparkSession, files.join(folder, "quarantine"))
    if not table.exists():
        table.replace(
            with_parsed_date(staged_links)
            .distinct()
            .withColumn("line_id", lit(None).cast("bigint"))
        )

    def upsert_links(lines: DataFrame, batch_id: int) -> None:
        with cached(xml_dumps.parse_links(lines)) as parsed_df:
            append_batch_idempotently(quarantine, rejected(parsed_df), batch_id)
            table.upsert(_get_unapplied_records(parsed_df, table.read()), ["id"])

    return for_each_batch(
        filter_dump_lines(xml_lines, LINK_DUMP), upsert_links, folder, interval
    )


def _get_unapplied_records(parsed_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the batch's latest record per ID, unless that line or a later one has already been applied."""
    min_line_id = parsed_df.agg(F.min("position")).first()[0]
    # When lines arrive in order, Parquet statistics let this filter skip the whole table.
    applied_df = existing_df.filter(col("line_id") >= lit(min_line_id)).select(
        "id", col("line_id").alias("applied")
    )
    records = get_latest_records(parsed_df, col("position").alias("line_id")).join(
        applied_df, "id", "left"
    )
    return records.filter(
        col("applied").isNull() | (col("line_id") > col("applied"))
    ).drop("applied")


def quick_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the matches committed by :func:`follow_quick_duplicates`."""
    return spark.read.schema(QUICK_DUPLICATE_SCHEMA).parquet(
        files.join(folder, "matches")
    )


def follow_quick_duplicates(
    questions: DataFrame,
    links: DataFrame,
    folder: str,
    within_seconds: int = SECONDS_PER_DAY,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream-stream join that emits duplicate links created up to ``within_seconds`` after their question.

    Either side may arrive first. The join key includes the link's time bucket, which spreads a heavily linked
    post across tasks to reduce skew and compares each question only with links created around the same time.
    """
    time_bucket = floor(unix_seconds("creation_date") / within_seconds)
    question_events = (
        with_parsed_date(questions)
        .dropna(subset="creation_date")
        .select(
            "id",
            col("creation_date").alias("asked_at"),
            explode(array(time_bucket, time_bucket + 1)).alias("period"),
        )
    )
    link_events = (
        with_parsed_date(filter_duplicate_links(links))
        .dropna(subset="creation_date")
        .select(
            col("id").alias("link_id"),
            col("post_id").alias("id"),
            col("related_post_id").alias("original_id"),
            col("creation_date").alias("linked_at"),
            time_bucket.alias("period"),
        )
        .dropDuplicates(["link_id"])
    )
    delay = unix_seconds("linked_at") - unix_seconds("asked_at")
    matches = (
        link_events.join(question_events, ["id", "period"])
        .filter(delay.between(0, within_seconds))
        .select(
            "link_id",
            "id",
            "original_id",
            "asked_at",
            "linked_at",
            delay.alias("delay_seconds"),
        )
    )
    writer = matches.writeStream.format("parquet").option(
        "path", files.join(folder, "matches")
    )
    return start(questions.sparkSession, writer, folder, interval)
