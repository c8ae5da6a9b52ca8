"""The command line: one subcommand for each job."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from askedbefore.functions.parsing import (
    ANY_TIMESTAMP_FORMAT,
    CSV_TIMESTAMP_PATTERN,
    DATABASE_TIMESTAMP_PATTERN,
    XML_TIMESTAMP_PATTERN,
)
from askedbefore.models.features import DEFAULT_NUM_FEATURES, HashedTerms
from askedbefore.models.one_vs_rest import Training
from askedbefore.operators.corpus import DEFAULT_TAGS, CorpusRules
from askedbefore.operators.splitting import SplitRules, build_model_datasets
from askedbefore.plans import (
    audit,
    corpus,
    ingest,
    matching,
    refresh,
    retraining,
    training,
)
from askedbefore.queries.catalog import get_all_queries
from askedbefore.sources import csv_files, files, xml_dumps
from askedbefore.sources.buckets import write_bucketed
from askedbefore.sources.export import EXPORT_TABLES, RawExport
from askedbefore.sources.forum import (
    FORUM_TABLES,
    Forum,
    find_table,
    read_stop_words,
    read_table,
)
from askedbefore.sources.published import PublishedCorpus
from askedbefore.sources.tables import Table, read_parquet, write_partitioned_parquet
from askedbefore.sources.warehouse import DEFAULT_BATCH_SIZE, Warehouse
from askedbefore.streaming import answers, duplicates, feed, links
from askedbefore.streaming.runtime import read_table_stream

Arguments = argparse.Namespace
AddCommand = Callable[..., argparse.ArgumentParser]

MAX_DISPLAY_ROWS = 100
TIMESTAMP_FORMATS = {
    "csv": CSV_TIMESTAMP_PATTERN,
    "xml": XML_TIMESTAMP_PATTERN,
    "database": DATABASE_TIMESTAMP_PATTERN,
    "any": ANY_TIMESTAMP_FORMAT,
}
STREAMING_JOBS = (
    "link-dump",
    "duplicates",
    "class-growth",
    "quick-duplicates",
    "best-answers",
    "intake",
    "terms",
)


def _load_csv(spark: SparkSession, args: Arguments) -> None:
    """Load multi-line Latin-1 CSV files into a table, replacing any earlier load."""
    records = csv_files.records_of_files(spark, args.files)
    warehouse = Warehouse(spark, args.warehouse)
    report = ingest.load_csv(
        records,
        warehouse,
        args.table,
        args.date_column,
        args.batch_size,
        args.database,
        TIMESTAMP_FORMATS[args.date_form],
        args.date_pattern,
        args.no_schema,
    )
    print(
        f"{report.records} records read, {report.rejected} rejected, {report.lost_dates} dates unreadable."
    )


def _load_xml(spark: SparkSession, args: Arguments) -> None:
    """Append the row elements of XML files, in any layout, to a document collection."""
    lines = xml_dumps.xml_scan(spark, args.files, args.row_tag)
    ingest.load_xml(
        lines, Warehouse(spark, args.warehouse), args.collection, args.batch_size
    )


def _convert_links(spark: SparkSession, args: Arguments) -> None:
    """Convert XML dumps of post links to CSV, and load that as the link table."""
    print(
        ingest.convert_links(
            xml_dumps.xml_scan(spark, args.files), Warehouse(spark, args.warehouse)
        )
    )


def _split_posts(spark: SparkSession, args: Arguments) -> None:
    """Split XML dumps of posts into question, answer and tag tables."""
    ingest.split_posts(
        xml_dumps.xml_scan(spark, args.files), Warehouse(spark, args.warehouse)
    )


def _stage(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stage a raw export as the four forum tables."""
    return ingest.stage_export(
        _read_raw_export(spark, args), Warehouse(spark, args.warehouse)
    )


def _check(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate the four forum tables, and write the failing rows."""
    return audit.check_integrity(Forum.read_checked(spark, args.tables), args.output)


def _build_corpus(spark: SparkSession, args: Arguments) -> None:
    """Write the labelled originals and duplicates; the source is a folder of tables or a JDBC URL."""
    rules = CorpusRules(args.tags, args.answers, args.text_from)
    if args.source.startswith("jdbc:"):
        corpus.build_corpus_from_database(
            spark, args.source, args.output, rules, args.database_tables
        )
    else:
        corpus.build_corpus(Forum.read_checked(spark, args.source), args.output, rules)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Write the originals and duplicates as two plain Parquet datasets, which refresh keeps at the same paths."""
    rules = CorpusRules(args.tags, args.answers, args.text_from)
    PublishedCorpus(spark, args.output).publish(
        Forum.read_checked(spark, args.tables), rules
    )


def _export_table(spark: SparkSession, args: Arguments) -> None:
    """Copy a stored table's current rows into a new folder of plain Parquet."""
    rows = read_parquet(spark, args.table)
    if args.buckets:
        write_bucketed(rows, args.output, "id", args.buckets)
    else:
        write_partitioned_parquet(rows, args.output, args.by)


def _retrain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Refresh the corpus from a later export, train new rankers, and compare them with the old ones."""
    export = _read_raw_export(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    recipe = _build_recipe(spark, args)
    return retraining.retrain_on_export(
        export, warehouse, args.corpus, args.rankers, args.output, recipe
    )


def _train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train, save and evaluate a ranker per tag. A corpus folder serves as both originals and duplicates."""
    recipe = _build_recipe(spark, args)
    pairs = corpus.read_pairs(spark, args.originals, args.duplicates, recipe.tags)
    return training.evaluate_by_tag(
        build_model_datasets(pairs, recipe.split), args.output, recipe
    )


def _match(spark: SparkSession, args: Arguments) -> None:
    """Rank the answers of saved rankers for a Parquet table of id, body and tag_list."""
    matching.match_questions(
        args.rankers, read_parquet(spark, args.questions), args.output, args.top
    )


def _suggest(spark: SparkSession, args: Arguments) -> None:
    """Follow the table incoming_questions as a stream, and append the likeliest answers for each question."""
    incoming = _stream(spark, args, "incoming_questions")
    feed.suggest_answers(
        incoming, args.rankers, args.output, args.top, args.interval
    ).awaitTermination()


def _follow(spark: SparkSession, args: Arguments) -> None:
    """Follow input tables as streams, and keep one job's tables current in the output folder."""
    table = partial(read_table, spark, args.tables)
    stream = partial(_stream, spark, args)
    match args.subject:
        case "link-dump":
            job = partial(
                links.follow_link_dump, stream("xml_lines"), table("post_links")
            )
        case "duplicates":
            job = partial(
                duplicates.grow_duplicates,
                stream("post_links"),
                Forum.read(spark, args.tables),
            )
        case "class-growth":
            job = partial(
                duplicates.follow_class_growth,
                stream("post_links"),
                Forum.read(spark, args.tables),
            )
        case "quick-duplicates":
            job = partial(
                links.follow_quick_duplicates, stream("questions"), stream("post_links")
            )
        case "best-answers":
            job = partial(answers.follow_best_answers, stream("answers"))
        case "intake":
            job = partial(feed.monitor_intake, stream("incoming_questions"))
        case _:
            inputs = (
                stream("incoming_questions"),
                table("questions"),
                read_stop_words(spark, args.tables),
            )
            job = partial(feed.follow_document_frequencies, *inputs)
    job(folder=args.output, interval=args.interval).awaitTermination()


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Go from a raw export to rankers and reports, resuming where an earlier run stopped."""
    return training.run_full_pipeline(
        spark, _read_raw_export(spark, args), args.output, _build_recipe(spark, args)
    )


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a later export into the staged tables and the corpus."""
    changes = refresh.refresh_corpus(
        _read_raw_export(spark, args), Warehouse(spark, args.warehouse), args.corpus
    )
    return changes.groupBy("kind", "change_type").count()


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run SQL over the four forum tables and the views originals and duplicates."""
    return corpus.run_sql(Forum.read_checked(spark, args.tables), args.query)


def _query(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run a ready-made job, report or experiment, and show or write its result."""
    result = get_all_queries()[args.name](spark, args.tables)
    if args.output is None:
        return result
    result.write.parquet(args.output)
    return None


def _stream(spark: SparkSession, args: Arguments, name: str) -> DataFrame:
    if (
        args.interval
        and Table(spark, find_table(spark, args.tables, name)).was_started()
    ):
        raise ValueError(
            f"A running stream would miss later writes to the stored table {name}; leave out --interval."
        )
    return read_table_stream(spark, args.tables, name, job_folder=args.output)


def _read_raw_export(spark: SparkSession, args: Arguments) -> RawExport:
    return RawExport.from_files(
        spark, **{name: getattr(args, f"{name}_files") for name in EXPORT_TABLES}
    )


def _build_recipe(spark: SparkSession, args: Arguments) -> training.Recipe:
    stop_words = (
        tuple(files.read_text(spark, args.stop_words).split())
        if args.stop_words
        else None
    )
    return training.Recipe(
        tuple(args.tags),
        SplitRules(args.threshold, args.train_fraction, args.seed),
        HashedTerms(stop_words, args.num_features, args.cleaning),
        Training(
            penalty=args.penalty,
            weights=args.weights,
            max_iterations=args.max_iterations,
        ),
        args.block_size,
    )


def _add_export_options(parser: argparse.ArgumentParser) -> None:
    for name in EXPORT_TABLES:
        parser.add_argument(
            f"--{name}-files", required=True, help="a file, folder or glob"
        )


def _add_recipe_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--tags", nargs="+", default=DEFAULT_TAGS)
    parser.add_argument(
        "--threshold",
        type=int,
        default=SplitRules.threshold,
        help="training rows a class must exceed",
    )
    parser.add_argument(
        "--train-fraction", type=float, default=SplitRules.train_fraction
    )
    parser.add_argument("--seed", type=int, default=SplitRules.seed)
    parser.add_argument(
        "--stop-words", help="a text file of words; by default MLlib's English list"
    )
    parser.add_argument("--num-features", type=int, default=DEFAULT_NUM_FEATURES)
    parser.add_argument(
        "--cleaning", choices=["thorough", "light"], default=HashedTerms.cleaning
    )
    parser.add_argument("--penalty", type=float, default=Training.penalty)
    parser.add_argument(
        "--weights", choices=["balanced", "none"], default=Training.weights
    )
    parser.add_argument("--max-iterations", type=int, default=Training.max_iterations)
    parser.add_argument(
        "--block-size",
        type=int,
        default=training.Recipe.block_size,
        help="classifiers between saves",
    )


def _add_loading_commands(command: AddCommand) -> None:
    load_csv = command(_load_csv, "warehouse", "table", "files")
    load_csv.add_argument("--date-column", help="the column to parse as a UTC time")
    load_csv.add_argument(
        "--date-form",
        choices=TIMESTAMP_FORMATS,
        default="csv",
        help="a source's form, or any ordinary one",
    )
    load_csv.add_argument(
        "--date-pattern", help="a further form, such as 'dd/MM/yyyy HH:mm'"
    )
    load_csv.add_argument(
        "--no-schema",
        action="store_true",
        help="infer numbers from the files, whatever the table",
    )
    load_csv.add_argument(
        "--database", help="a JDBC URL to store the table in, instead of the warehouse"
    )
    load_xml = command(_load_xml, "warehouse", "collection", "files")
    load_xml.add_argument(
        "--row-tag", default=xml_dumps.ROW_TAG, help="the name of the elements to load"
    )
    for loader in (load_csv, load_xml):
        loader.add_argument("--batch-size", type=int, default=DEFAULT_BATCH_SIZE)
    command(_convert_links, "warehouse", "files")
    command(_split_posts, "warehouse", "files")
    _add_export_options(command(_stage, "warehouse"))
    command(_check, "tables", "output")
    layout = command(_export_table, "table", "output").add_mutually_exclusive_group()
    layout.add_argument(
        "--by", nargs="+", default=[], help="columns to make folders of"
    )
    layout.add_argument(
        "--buckets",
        type=int,
        help="bucket by id, so that later joins on it shuffle none of the rows",
    )


def _add_corpus_commands(command: AddCommand) -> None:
    build = command(_build_corpus, "source", "output")
    for builder in (build, command(_publish, "tables", "output")):
        builder.add_argument("--tags", nargs="+", default=DEFAULT_TAGS)
        builder.add_argument(
            "--answers", choices=["best", "all"], default=CorpusRules.which
        )
        builder.add_argument(
            "--text-from",
            choices=["duplicate", "original"],
            default=CorpusRules.text_from,
        )
    build.add_argument(
        "--database-tables",
        nargs=4,
        default=FORUM_TABLES,
        metavar=tuple(map(str.upper, FORUM_TABLES)),
    )
    _add_export_options(command(_refresh, "warehouse", "corpus"))
    command(_sql, "tables", "query")


def _add_ranker_commands(command: AddCommand) -> None:
    _add_recipe_options(command(_train, "originals", "duplicates", "output"))
    match = command(_match, "rankers", "questions", "output")
    match.add_argument("--top", type=int, help="keep only this many answers")
    for chain in (
        command(_run, "output"),
        command(_retrain, "warehouse", "corpus", "rankers", "output"),
    ):
        _add_export_options(chain)
        _add_recipe_options(chain)


def _add_streaming_commands(command: AddCommand) -> None:
    suggest = command(_suggest, "rankers", "tables", "output")
    suggest.add_argument("--top", type=int, default=3)
    follow = command(_follow, "tables", "output")
    follow.add_argument("subject", choices=STREAMING_JOBS)
    for streaming in (suggest, follow):
        streaming.add_argument(
            "--interval",
            help="keep running, with a batch every interval such as '1 minute'",
        )


def _add_query_command(command: AddCommand) -> None:
    query = command(_query)
    queries = get_all_queries()
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query.add_argument("tables")
    query.add_argument("--output", help="a new folder for the result, as Parquet")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {each.__doc__}" for name, each in queries.items()
    )


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands; each sets ``job`` to the function that runs it."""
    parser = argparse.ArgumentParser(
        prog="askedbefore", description="Match new forum questions to existing answers."
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Callable, *positionals: str) -> argparse.ArgumentParser:
        name = job.__name__.strip("_").replace("_", "-")
        subcommand = subcommands.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subcommand.set_defaults(job=job)
        for positional in positionals:
            subcommand.add_argument(
                positional, nargs="+" if positional == "files" else None
            )
        return subcommand

    _add_loading_commands(command)
    _add_corpus_commands(command)
    _add_ranker_commands(command)
    _add_streaming_commands(command)
    _add_query_command(command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand in the current Spark session, or a new one, and show its result if it has any."""
    args = build_parser().parse_args(argv)
    spark = (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName("askedbefore").getOrCreate()
    )
    result = args.job(spark, args)
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
