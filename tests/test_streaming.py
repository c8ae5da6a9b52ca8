"""Tests that streaming jobs match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from askedbefore.models.rankers import Rankers
from askedbefore.queries import steps_sql, streams_sql
from askedbefore.queries.inputs import train_and_save_rankers
from askedbefore.sources.forum import Forum, read_stop_words, read_table, table_path
from askedbefore.sources.tables import Table
from askedbefore.streaming import answers, duplicates, feed, links, runtime
from tests import samples
from tests.helpers import (
    Stopped,
    assert_results_equal,
    rows,
    run_sql,
    fail_before_publish,
)


class IncrementalLoadSimulator:
    """Loads forum table rows in random order in three increments, restarting the job after each."""

    def __init__(self, spark, source_dir, folder, monkeypatch):
        self.spark = spark
        self.source_dir = source_dir
        self.monkeypatch = monkeypatch
        self.inbox = str(folder / "inbox")
        self.output = str(folder / "output")

    def deliver(self, table_name, increment):
        table = pq.read_table(table_path(self.source_dir, table_name))
        shuffled_indices = random.Random(table_name).sample(
            range(table.num_rows), table.num_rows
        )
        landing_dir = Path(table_path(self.inbox, table_name))
        landing_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.take(shuffled_indices[increment::3]),
            landing_dir / f"{increment}.parquet",
        )
        return runtime.read_table_stream(
            self.spark, self.inbox, table_name, files_per_batch=1
        )

    def run(self, start_query, *table_names, crash=True):
        """Run the job once per increment.

        If `crash` is set, the second micro-batch fails after it is written but before it is checkpointed,
        so the final run has to replay it.
        """
        for increment in range(3):
            streams = [
                self.deliver(table_name, increment) for table_name in table_names
            ]
            if increment == 1 and crash:
                with self.monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="Stopped"
                ):
                    for module in (runtime, duplicates, links, feed):
                        patch.setattr(module, "for_each_batch", stop_after_a_batch)
                    start_query(*streams).awaitTermination()
            else:
                start_query(*streams).awaitTermination()


def stop_after_a_batch(
    stream, handle, folder, interval, for_each_batch=runtime.for_each_batch
):
    def process_batch_and_fail(batch_df, batch_id):
        handle(batch_df, batch_id)
        raise Stopped

    return for_each_batch(stream, process_batch_and_fail, folder, interval)


@pytest.fixture
def arrivals(spark, awkward_dir, tmp_path, monkeypatch):
    return IncrementalLoadSimulator(spark, awkward_dir, tmp_path, monkeypatch)


def test_link_dump(spark, awkward_dir, arrivals):
    staged_df = read_table(spark, awkward_dir, "post_links")
    arrivals.run(
        lambda lines: links.follow_link_dump(lines, staged_df, arrivals.output),
        "xml_lines",
    )
    assert_results_equal(
        links.link_table(spark, arrivals.output).read(),
        run_sql(awkward_dir, streams_sql.CURRENT_LINKS),
    )
    quarantined = rows(Table(spark, f"{arrivals.output}/quarantine").read(), "position")
    assert len(quarantined) == len(set(quarantined)) > 3


def test_duplicate_pairs(spark, awkward_dir, arrivals):
    forum = Forum.read(spark, awkward_dir)
    arrivals.run(
        lambda stream: duplicates.grow_duplicates(stream, forum, arrivals.output),
        "post_links",
    )
    assert_results_equal(
        duplicates.read_streamed_duplicates(spark, arrivals.output),
        run_sql(awkward_dir, steps_sql.DUPLICATE_PAIRS),
    )


def test_class_growth(spark, awkward_dir, arrivals):
    forum = Forum.read(spark, awkward_dir)
    arrivals.run(
        lambda stream: duplicates.follow_class_growth(stream, forum, arrivals.output),
        "post_links",
    )
    assert_results_equal(
        duplicates.class_growth(spark, arrivals.output),
        run_sql(awkward_dir, streams_sql.CLASS_GROWTH),
    )


def test_class_growth_counts_exactly_once_after_failure_between_table_writes(
    spark, awkward_dir, arrivals
):
    def run_increment(increment):
        stream = arrivals.deliver("post_links", increment)
        duplicates.follow_class_growth(
            stream, Forum.read(spark, awkward_dir), arrivals.output
        ).awaitTermination()

    run_increment(0)
    with fail_before_publish("counted_links"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_increment(1)
    run_increment(2)
    assert_results_equal(
        duplicates.class_growth(spark, arrivals.output),
        run_sql(awkward_dir, streams_sql.CLASS_GROWTH),
    )


def test_quick_duplicates(spark, awkward_dir, arrivals):
    arrivals.run(
        lambda *streams: links.follow_quick_duplicates(*streams, arrivals.output),
        "questions",
        "post_links",
        crash=False,
    )
    assert_results_equal(
        links.quick_duplicates(spark, arrivals.output),
        run_sql(awkward_dir, streams_sql.QUICK_DUPLICATES),
    )


def test_best_answers(spark, awkward_dir, arrivals):
    arrivals.run(
        lambda stream: answers.follow_best_answers(stream, arrivals.output), "answers"
    )
    assert_results_equal(
        answers.best_answer_table(spark, arrivals.output).read(),
        run_sql(awkward_dir, streams_sql.CURRENT_BEST_ANSWERS),
    )
    assert "RocksDB" in Path(arrivals.output, "checkpoint/offsets/0").read_text()
    assert all(spark.conf.get(key, None) is None for key in runtime.STATE_STORE_CONFIG)


def test_hourly_intake(spark, awkward_dir, arrivals):
    arrivals.run(
        lambda stream: feed.monitor_intake(stream, arrivals.output),
        "incoming_questions",
    )
    assert_results_equal(
        feed.intake_table(spark, arrivals.output).read(),
        run_sql(awkward_dir, streams_sql.HOURLY_INTAKE),
    )


def test_document_frequencies(spark, awkward_dir, arrivals):
    staged_df = read_table(spark, awkward_dir, "questions")
    stop_words = read_stop_words(spark, awkward_dir)
    arrivals.run(
        lambda stream: feed.follow_document_frequencies(
            stream, staged_df, stop_words, arrivals.output
        ),
        "incoming_questions",
    )
    assert_results_equal(
        feed.read_document_frequencies(spark, arrivals.output),
        run_sql(awkward_dir, streams_sql.DOCUMENT_FREQUENCIES),
    )


def test_suggestions(spark, awkward_dir, arrivals):
    rankers_path = train_and_save_rankers(spark, awkward_dir)
    arrivals.run(
        lambda stream: feed.suggest_answers(stream, rankers_path, arrivals.output),
        "incoming_questions",
    )
    suggestions_df = feed.suggestion_table(spark, arrivals.output).read()
    batch_matches_df = Rankers.load(spark, rankers_path).match(
        read_table(spark, awkward_dir, "incoming_questions"), k=3
    )
    assert_results_equal(
        suggestions_df, batch_matches_df.select(suggestions_df.columns)
    )


def test_late_arriving_link_does_not_widen_id_range_filter(spark):
    batch_df = samples.make_input_df(
        spark, "post_links", [(n, None, n, 0, 3) for n in (7, *range(9_000, 9_010))]
    )
    assert (
        spark.range(10_000).filter(duplicates.build_id_range_filter(batch_df)).count()
        == 11
    )
