"""Test helpers for comparing Spark results with DuckDB results and expected rows."""

import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb

from askedbefore.execution import create_local_df
from askedbefore.operators import skew
from askedbefore.sources import files


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def plans_for_large_data(spark):
    """Disable automatic broadcast joins and lower the hot-key threshold to force cluster-scale query plans."""
    with mock.patch.object(skew, "ROWS_PER_SLICE", 10):
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            yield


def run_queries(spark, data_dir, queries):
    """Run queries concurrently, since a single query leaves most cores idle. Return a result lookup function."""
    with ThreadPoolExecutor(4) as pool:
        futures = {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in queries
        }
    return lambda query: futures[query].result()


def run_sql(data_dir, sql):
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return (
        [_normalize_value(item) for item in value] if isinstance(value, list) else value
    )


def _contains_float(value):
    return isinstance(value, float) or (
        isinstance(value, list) and any(map(_contains_float, value))
    )


def _row_sort_key(row):
    return [(value is None, value) for value in row if not _contains_float(value)]


def rows(result, *columns):
    """Collect a DataFrame or Arrow table as sorted tuples, with timestamps in UTC and nulls last."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    values = [table[column].to_pylist() for column in columns or table.column_names]
    return sorted(
        (tuple(map(_normalize_value, row)) for row in zip(*values)), key=_row_sort_key
    )


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return type(left) is type(right) and left == right


def assert_results_equal(actual, expected):
    """Assert that both results have the same columns and rows, ignoring row order and floating-point error."""
    actual, expected = (
        result.toArrow() if hasattr(result, "toArrow") else result
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    mismatches = [
        pair for pair in zip(rows(actual), rows(expected)) if not _is_close(*pair)
    ]
    assert not mismatches[:3]
    assert actual.num_rows == expected.num_rows


def get_physical_plan(df):
    """Return a DataFrame's formatted physical plan, including scan details."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_shuffled_and_written_records(spark, job):
    """Run ``job`` and return its result and the number of records its tasks shuffled or wrote."""
    return sum_stage_metric(
        spark, job, lambda stage: stage.shuffleWriteRecords() + stage.outputRecords()
    )


def count_input_records(spark, job):
    """Run ``job`` and return its result and the number of records its tasks read."""
    return sum_stage_metric(spark, job, lambda stage: stage.inputRecords())


def sum_stage_metric(spark, job, metric_fn):
    """Run ``job`` and return its result and the sum of ``metric_fn`` over its executed stages."""

    def compute_total():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        stages = {
            stage
            for job_id in tracker.getJobIdsForGroup(group)
            for stage in tracker.getJobInfo(job_id).stageIds
        }
        # Skipped stages process no records, and long-running sessions evict them from the status store immediately.
        executed = [
            stage
            for stage in stages
            if (info := tracker.getStageInfo(stage)) and info.numCompletedTasks
        ]
        attempts = map(context.statusStore().lastStageAttempt, executed)
        return sum(map(metric_fn, attempts))

    group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group)
    try:
        return job(), compute_total()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def evaluate_expression(spark, expression, values, data_type="string"):
    """Apply ``expression`` to a column of ``values`` and return the results in input order."""
    df = create_local_df(spark, enumerate(values), f"n int, value {data_type}")
    return [
        result
        for _, result in rows(df.select("n", expression(df["value"]).alias("result")))
    ]


@contextmanager
def failing_on(owner, method, should_fail):
    """Patch ``method`` to raise :class:`Stopped` when ``should_fail`` returns true for its positional arguments."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if should_fail(*args):
            raise Stopped
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, inject_failure):
        yield


def fail_before_publish(name):
    """Inject a failure between writing and publishing the table whose directory ends in ``name``."""
    return failing_on(
        files,
        "publish_text",
        lambda spark, staging_path, path, text: f"{name}/_manifest" in path,
    )


class Stopped(Exception):
    """Raised to simulate a job being killed."""
