"""Read and write the four-line text report of a ranker's evaluation metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, regexp_extract

# Report lines in output order, as (summary column, data type, label).
REPORT_LINES = (
    ("threshold", "int", "Minimum number of questions linked to an answer"),
    ("num_features", "int", "Number of terms"),
    ("num_classes", "bigint", "Number of answer classes"),
    ("average_rank", "double", "Average rank"),
)
NULL_PLACEHOLDER = "none"


def write_reports(summary_df: DataFrame, path: str) -> None:
    """Write one text file for each row of a per-tag summary, under ``path/tag=<tag>``."""
    lines = [
        concat(
            lit(f"{label}: "),
            coalesce(col(column).cast("string"), lit(NULL_PLACEHOLDER)),
        )
        for column, _, label in REPORT_LINES
    ]
    summary_df.select("tag", concat_ws("\n", *lines).alias("value")).write.partitionBy(
        "tag"
    ).text(path)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Parse the reports under ``path`` into one row of metrics per tag."""
    reports = spark.read.schema("value string, tag string").text(path, wholetext=True)
    metric_columns = [
        regexp_extract("value", f"(?m)^{label}: (.*)$", 1)
        .try_cast(data_type)
        .alias(column)
        for column, data_type, label in REPORT_LINES
    ]
    return reports.select("tag", *metric_columns)
