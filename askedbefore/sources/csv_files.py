"""Read and write CSV files with headers whose quoted fields contain commas, escaped quotes and line breaks.

Spark's built-in reader cannot split multiline files, alters line endings within fields, and reports neither a record's
position nor why it was rejected. Files are therefore first split into *records*:
``file_id, file_name, position, header, record``. The header line is the record at position 0.

The same dialect applies regardless of file size. Records end in LF or CRLF, and blank lines are skipped. A quote opens
a quoted section only at the start of a field, and only if another quote follows in the file; otherwise it is a literal
character. A field that is empty or ``NA``, quoted or not, is null.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    format_string,
    get,
    length,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    raise_error,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from askedbefore.execution import collect_at_most, materialize
from askedbefore.functions.arrays import let
from askedbefore.functions.parsing import ANY_TIMESTAMP_FORMAT, CSV_TIMESTAMP_PATTERN
from askedbefore.operators.skew import with_running_total
from askedbefore.sources import files
from askedbefore.sources.lines import (
    decode_bytes,
    read_numbered_lines,
    with_multiline_state,
)
from askedbefore.sources.records import (
    FieldTypes,
    get_rejection_reason,
    snake_case,
    try_cast_text,
    with_typed_row,
)

ENCODING = "ISO-8859-1"
NULL_VALUE = "NA"

# Field names and types for each kind of export file.
LAYOUTS: dict[str, FieldTypes] = {
    "questions": {
        "Id": "bigint",
        "OwnerUserId": "bigint",
        "CreationDate": "string",
        "ClosedDate": "string",
        "Score": "int",
        "Title": "string",
        "Body": "string",
    },
    "answers": {
        "Id": "bigint",
        "OwnerUserId": "bigint",
        "CreationDate": "string",
        "ParentId": "bigint",
        "Score": "int",
        "Body": "string",
    },
    "tags": {"Id": "bigint", "Tag": "string"},
}

# Larger files are read in splits instead of whole.
MAX_WHOLE_FILE_BYTES = 32 * 2**20
RUN_BYTES = 128 * 2**10
MAX_RECORD_BYTES = 256 * 2**20
MAX_COLUMNS = 10_000
MAX_RECORDS_PER_FILE = 250_000
BYTE_ORDER_MARK = b"\xef\xbb\xbf"
# Candidate types for inference, narrowest first, mapped to the column that counts values castable to each.
TYPE_COUNT_COLUMNS = {
    "bigint": "integers",
    "double": "decimals",
    "timestamp": "timestamps",
}

# Possessive quantifiers never backtrack, so matching takes linear time and constant stack depth for any field length.
_QUOTED = r'(?:"[^"]*+")*+'
_FIELD = _QUOTED + r"(?:[^,\r\n]++|\r(?!\n|\z))*+"
_RECORD = rf"(?!\r?(?:\n|\z)){_FIELD}(?:,{_FIELD})*+"
_ENDS_IN_QUOTES = rf'\A(?:{_QUOTED}(?!")[^,]*+,)*+{_QUOTED}"'


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, encoding: str = ENCODING
) -> DataFrame:
    """Read well-formed CSV files, inferring types if no ``schema`` is given. A malformed record fails the job."""
    return _parse_strict(records_of_files(spark, path, encoding), schema)


def read_csv_with_dates(
    spark: SparkSession,
    path: str,
    date_column: str,
    form: str = CSV_TIMESTAMP_PATTERN,
    pattern: str | None = None,
    schema: str | None = None,
    encoding: str = ENCODING,
) -> DataFrame:
    """Read CSV files like :func:`read_csv`, parsing ``date_column`` as a timestamp.

    Values that match neither ``form`` nor ``pattern`` become null.
    """
    df = _parse_strict(
        records_of_files(spark, path, encoding), schema, text_column=date_column
    )
    return df.withColumn(
        date_column, try_cast_text(df[f"`{date_column}`"], "timestamp", form, pattern)
    )


def _parse_strict(
    records: DataFrame, schema: str | None, text_column: str | None = None
) -> DataFrame:
    """Parse records, failing on malformed ones. Match fields by position if given a ``schema``, else by header name."""
    if schema is None:
        layout = infer_layout(records).layout
        raw_values = transform(lit(list(layout)), _get_field_text)
        num_fields = size("header")
    else:
        layout = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        raw_values = transform("fields", _value)
        num_fields = lit(len(layout))
    error = raise_error(
        format_string("Record %d of %s is malformed.", "position", "file_name")
    )

    def cast_or_fail(index: int, data_type: str) -> Column:
        text = get("texts", index)
        return when(
            text.isNotNull(),
            coalesce(try_cast_text(text, data_type, ANY_TIMESTAMP_FORMAT), error),
        )

    aligned = _tokenize_data_records(records).withColumn(
        "texts", when(size("fields") == num_fields, raw_values).otherwise(error)
    )
    types = {
        name: "string" if name == text_column else data_type
        for name, data_type in layout.items()
    }
    return aligned.select(
        *(
            cast_or_fail(index, types[name]).alias(name)
            for index, name in enumerate(types)
        )
    )


def write_csv(df: DataFrame, path: str, encoding: str = ENCODING) -> None:
    """Write CSV files with headers, readable by :func:`read_csv`. Timestamps are UTC with millisecond precision."""
    df.write.options(timeZone="UTC", maxRecordsPerFile=MAX_RECORDS_PER_FILE).csv(
        path,
        header=True,
        escape='"',
        nullValue=NULL_VALUE,
        encoding=encoding,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSS",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def extract_records_from_bytes(
    csv_files: DataFrame, encoding: str = ENCODING
) -> DataFrame:
    """Split each row's ``file_bytes`` into records without a shuffle. Other columns are passed through."""
    passthrough_columns = [
        column for column in csv_files.columns if column != "file_bytes"
    ]
    bom_length = when(
        substring("file_bytes", 1, 3) == lit(BYTE_ORDER_MARK), 3
    ).otherwise(0)
    text = decode_bytes(substr("file_bytes", bom_length + 1), encoding)
    extracted = csv_files.select(
        *passthrough_columns, regexp_extract_all(text, lit(_RECORD), 0).alias("records")
    )
    with_header = extracted.withColumn("header", _parse_fields(get("records", 0)))
    # posexplode_outer stops Spark from adding a filter for empty files, which would parse each file two more times.
    records = with_header.select(
        *passthrough_columns,
        "header",
        posexplode_outer("records").alias("position", "record"),
    )
    return records.withColumn("position", col("position").cast("bigint"))


def records_of_files(
    spark: SparkSession, paths: str | Sequence[str], encoding: str = ENCODING
) -> DataFrame:
    """Split CSV files of any size into records. Files whose paths sort later are treated as more recent."""
    binary_files = files.read_binary_files(spark, paths)
    is_large = col("length") > MAX_WHOLE_FILE_BYTES
    small_files = binary_files.filter(~is_large).select(
        col("_metadata.file_path").alias("file_name"),
        col("content").alias("file_bytes"),
    )
    records = extract_records_from_bytes(small_files, encoding)
    # A metadata filter is evaluated against the file listing, which avoids launching a task for every few files.
    if not binary_files.filter(
        col("_metadata.file_size") > MAX_WHOLE_FILE_BYTES
    ).isEmpty():
        chunks = read_numbered_lines(
            spark,
            paths,
            encoding,
            min_file_bytes=MAX_WHOLE_FILE_BYTES + 1,
            run_bytes=RUN_BYTES,
        )
        records = records.unionByName(_extract_records_from_chunks(chunks))
    return records.withColumn("file_id", col("file_name"))


def _extract_records_from_chunks(runs: DataFrame) -> DataFrame:
    """Extract the same records as :func:`extract_records_from_bytes` from ``runs``, chunks of consecutive lines.

    Only a small summary of each chunk is sorted, to find its starting position and whether it starts inside quotes.
    Each chunk is then split in place, and only fragments of records that span chunks need to be reassembled.
    """
    text = col("line_text")
    in_quotes = col("inside")
    fragment = col("piece")
    # A section still open after a file's last quote is treated as unquoted. This yields one row per large file.
    last_quoted = runs.groupBy("file_name").agg(
        F.max(when(text.contains('"'), col("line_id"))).alias("last")
    )
    has_later_quote = coalesce(col("line_id") < col("last"), lit(False))

    def summarize_chunk(starts_in_quotes: bool) -> Column:
        """Return the chunk's final quote state and fragment count.

        A sentinel quote appended to the chunk either closes an ``open`` section or becomes a separate fragment.
        """
        return let(
            _split_chunk(text, lit(starts_in_quotes), has_later_quote),
            lambda fragments: struct(
                (has_later_quote & (try_element_at(fragments, lit(-1)) != '"')).alias(
                    "open"
                ),
                size(fragments).alias("pieces"),
            ),
        )

    summaries = materialize(
        runs.join(broadcast(last_quoted), "file_name").select(
            "file_name",
            "split",
            "line_id",
            has_later_quote.alias("probed"),
            array(summarize_chunk(False), summarize_chunk(True)).alias("by"),
        )
    )
    with_state = with_multiline_state(
        summaries, from_outside=col("by")[0]["open"], from_inside=col("by")[1]["open"]
    )
    summary = col("by")[in_quotes.cast("int")]
    num_completed = summary["pieces"] - col("probed").cast("int")
    with_totals = with_running_total(
        with_state,
        "ended",
        num_completed,
        ["file_name"],
        col("split"),
        ["line_id"],
        size_like=summaries,
    )
    offsets = with_totals.select(
        "line_id",
        "inside",
        summary["open"].alias("open"),
        (col("ended") - num_completed).alias("first"),
    )

    split_chunks = runs.join(materialize(offsets), "line_id").withColumn(
        "pieces", _split_chunk(text, in_quotes, col("open"))
    )
    is_continuation = in_quotes & (col("nth") == 0)
    is_unterminated = col("open") & (col("nth") == col("count") - 1)
    without_sentinels = fragment.substr(
        is_continuation.cast("int") + 1,
        length(fragment)
        - is_continuation.cast("int")
        - 2 * is_unterminated.cast("int"),
    )
    fragments = (
        split_chunks.withColumn("count", size("pieces"))
        .select(
            "file_name",
            *offsets.columns,
            "count",
            posexplode_outer("pieces").alias("nth", "piece"),
        )
        .dropna(subset="nth")
        .withColumns(
            {
                "position": col("first") + col("nth"),
                "is_part": is_continuation | is_unterminated,
            }
        )
        .withColumn(
            "piece", when(col("is_part"), without_sentinels).otherwise(fragment)
        )
    )
    can_skip_reassembly = (
        ~col("is_part")
        & (col("position") > 0)
        & (octet_length(fragment) < MAX_RECORD_BYTES)
    )
    reassembled = _joined(
        materialize(
            fragments.filter(~can_skip_reassembly).select(
                "file_name", "position", "line_id", "piece"
            )
        )
    )
    records = (
        fragments.filter(can_skip_reassembly)
        .select("file_name", "position", fragment.alias("record"))
        .unionByName(reassembled)
    )
    headers = reassembled.filter(col("position") == 0).select(
        "file_name", _parse_fields(col("record")).alias("header")
    )
    return records.join(broadcast(headers), "file_name")


def _split_chunk(
    chunk: Column, starts_in_quotes: Column, append_quote: Column
) -> Column:
    """Split a chunk into record fragments as if it were a whole file.

    A sentinel quote is prepended if ``starts_in_quotes``, and appended on its own line if ``append_quote``.
    """
    with_sentinels = concat(
        when(starts_in_quotes, '"').otherwise(""),
        chunk,
        when(append_quote, '\n"').otherwise(""),
    )
    return regexp_extract_all(with_sentinels, lit(_RECORD), 0)


def _joined(fragments: DataFrame) -> DataFrame:
    """Reassemble records from their fragments, raising ``ValueError`` if one exceeds ``MAX_RECORD_BYTES``."""
    by_record = fragments.groupBy("file_name", "position")
    sizes = by_record.agg(F.sum(octet_length("piece") + 1).alias("size"))
    for oversized in sizes.filter(col("size") > MAX_RECORD_BYTES).take(1):
        raise ValueError(
            f"Record {oversized.position} of {oversized.file_name} runs on for {oversized.size:,} bytes."
        )
    record_text = array_join(
        sort_array(collect_list(struct("line_id", "piece")))["piece"], "\n"
    )
    return materialize(by_record.agg(record_text.alias("record")))


def _parse_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    return transform(
        regexp_extract_all(concat(record, lit(",")), lit(f"({_QUOTED}[^,]*+),")),
        unquote,
    )


def _value(field: Column) -> Column:
    return when(~field.isin("", NULL_VALUE), field)


def tokenize_records(records: DataFrame) -> DataFrame:
    """Add ``fields`` so that a layout can be inferred and then applied without tokenizing twice.

    An inferred layout rejects only records with the wrong number of fields, so only those keep their raw text.
    """
    malformed_text = when(size("fields") != size("header"), col("record"))
    return _ensure_fields(records).select(
        "file_id",
        "file_name",
        "position",
        "header",
        "fields",
        malformed_text.alias("record"),
    )


def _ensure_fields(records: DataFrame) -> DataFrame:
    return (
        records
        if "fields" in records.columns
        else records.withColumn("fields", _parse_fields(col("record")))
    )


def _tokenize_data_records(records: DataFrame) -> DataFrame:
    return _ensure_fields(records.filter(col("position") > 0))


def _get_field_text(name: Column) -> Column:
    return _value(get("fields", (array_position("header", name) - 1).cast("int")))


def parse_records(
    records: DataFrame,
    layout: FieldTypes,
    date_column: str | None = None,
    time_format: str = CSV_TIMESTAMP_PATTERN,
    time_pattern: str | None = None,
    optional_fields: FieldTypes | None = None,
) -> DataFrame:
    """Cast and validate records, matching fields by header name; see :mod:`askedbefore.sources.records`.

    ``optional_fields`` never cause a rejection. ``lost_date`` flags a non-null date that failed to parse, and
    ``unread`` lists the header fields that are in neither ``layout`` nor ``optional_fields``.
    """
    columns = {**layout, **(optional_fields or {})}
    has_invalid_date = lit(False)
    if date_column is not None:
        if date_column not in columns:
            raise ValueError(f"The files have no column {date_column!r}.")
        columns[date_column] = "timestamp"
        has_date = get("texts", list(columns).index(date_column)).isNotNull()
        has_invalid_date = has_date & col("row")[snake_case(date_column)].isNull()

    names = lit(list(columns))
    required = F.slice(names, 1, len(layout))
    missing = array_except(required, "header") if layout else required
    schema_error = when(
        size(missing) > 0, concat(lit("header lacks "), array_join(missing, ", "))
    ).when(size("fields") != size("header"), "wrong number of fields")
    aligned = _tokenize_data_records(records).withColumns(
        {"texts": transform(names, _get_field_text), "reason": schema_error}
    )
    return with_typed_row(aligned, columns, time_format, time_pattern).select(
        "file_name",
        "position",
        "record",
        struct("file_id", "position").alias("sequence"),
        coalesce(
            "reason", get_rejection_reason({name: columns[name] for name in layout})
        ).alias("reason"),
        "row",
        has_invalid_date.alias("lost_date"),
        array_except("header", names).alias("unread"),
    )


def infer_types(
    records: DataFrame,
    by: Sequence[str] = (),
    types: Sequence[str] = tuple(TYPE_COUNT_COLUMNS),
) -> DataFrame:
    """Infer each column's type as the first of ``types`` that all its values can be cast to, or else string.

    Also counts each column's non-null values (``filled``) and the values castable to each type. The totals of all
    ``records`` and of those with the wrong number of fields (``ragged``) are reported under each file's first column.
    """
    is_complete = (col("position") > 0) & (size("fields") == size("header"))
    # Header lines and incomplete records yield null values, so columns with no values still appear in the result.
    name_value_pairs = zip_with(
        "header",
        when(is_complete, col("fields")).otherwise(array()),
        lambda name, field: struct(
            name.alias("column_name"), _value(field).alias("value")
        ),
    )
    cells = (
        _ensure_fields(records)
        .withColumn("is_complete", is_complete)
        .select(
            *by,
            "position",
            "is_complete",
            posexplode(name_value_pairs).alias("ordinal", "cell"),
        )
        .select(*by, "position", "is_complete", "ordinal", "cell.*")
    )
    value = col("value")
    non_null_count = col("filled")
    is_first_field = (col("position") > 0) & (col("ordinal") == 0)
    counts = cells.groupBy(*by, "column_name").agg(
        F.min("ordinal").alias("ordinal"),
        count_if(is_first_field).alias("records"),
        count_if(is_first_field & ~col("is_complete")).alias("ragged"),
        count(value).alias("filled"),
        *(
            count(try_cast_text(value, data_type, CSV_TIMESTAMP_PATTERN)).alias(
                TYPE_COUNT_COLUMNS[data_type]
            )
            for data_type in types
        ),
    )
    matching_types = [
        when(
            (non_null_count > 0)
            & (col(TYPE_COUNT_COLUMNS[data_type]) == non_null_count),
            data_type,
        )
        for data_type in types
    ]
    return counts.withColumn("inferred_type", coalesce(*matching_types, lit("string")))


@dataclass(frozen=True)
class InferenceResult:
    """An inferred ``layout``, the number of ``records`` seen, and how many had the wrong number of fields."""

    layout: FieldTypes
    records: int
    ragged: int


def infer_layout(
    records: DataFrame, types: Sequence[str] = tuple(TYPE_COUNT_COLUMNS)
) -> InferenceResult:
    """Infer a layout that fits every complete record, choosing from ``types`` and falling back to string."""
    column_stats = collect_at_most(
        infer_types(records, types=types), MAX_COLUMNS, "CSV columns"
    )
    if not column_stats:
        raise ValueError("The files have no header.")
    layout = {
        row.column_name: row.inferred_type
        for row in sorted(column_stats, key=lambda row: row.ordinal)
    }
    return InferenceResult(
        layout,
        sum(row.records for row in column_stats),
        sum(row.ragged for row in column_stats),
    )
