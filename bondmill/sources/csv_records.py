"""Read CSV files with headers in parallel, preserving record order and using one grammar at any file size.

Spark's built-in reader assigns a whole file to one task when quoted fields may span lines. Here each
task reads physical lines instead. A line preserves, toggles or resets the parser state (inside or outside
a quoted field), and so does a whole input split. One summary row per split is therefore enough to derive
each split's initial state and record offset. Only the lines of multiline records then need merging.

Most splits are *plain*: they have no blank lines and no line that leaves a quoted field open. Their
records are numbered by line position without a shuffle. Other splits track the parser state per line.

The grammar matches :mod:`bondmill.sources.csv_text`: LF and CRLF may be mixed, a quote opens a quoted field
only at the start of the field, and a byte-order mark and lines containing only spaces or tabs are ignored.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    every,
    greatest,
    input_file_block_start,
    input_file_name,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    raise_error,
    size,
    sort_array,
    struct,
    when,
)

from bondmill.functions.text import empty_to_null, is_full_match
from bondmill.sources import scratch
from bondmill.sources.csv_text import split_fields
from bondmill.sources.files import FileSystem

_CLOSED_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_CLOSED_LINE = rf"{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+"
_STATES = _OUTSIDE, _INSIDE = 0, 1
_SPLIT = ["file", "start"]
_SPLIT_LAYOUT = "file string, start long, last long"
_OPENING_LAYOUT = f"{_SPLIT_LAYOUT}, is_plain boolean, opening int, in_file long, offset long, base long"
# Ordered narrowest first. A column that fits none of these remains a string.
_INFERRED_TYPES = ("int", "bigint", "double", "date")

# These scratch tables hold raw text lines, which the default codec compresses poorly.
materialize = partial(scratch.materialize, compression="zstd")


@dataclass(frozen=True)
class CsvRecords:
    """A parsed CSV file: its ``header``, and ``rows`` with a 1-based ``record_no`` and a ``fields`` array."""

    header: list[str]
    rows: DataFrame

    def field(self, name: str) -> Column:
        """Return the value of the first column called ``name``, or null if it is empty."""
        return empty_to_null(col("fields")[self.header.index(name)])


def read_records(spark: SparkSession, path: str) -> CsvRecords:
    """Read a CSV file, or a folder of part files in name order. All parts must have the same header.

    A missing path, an unclosed quote or mismatched headers raise an error immediately. A record with
    the wrong number of fields raises lazily, when it is evaluated.
    """
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"No such CSV file: {path}")
    raw_df = _read_lines(spark, path)
    text = col("value")
    first_line, first_fields = raw_df.select(text, _parse_fields(text)).first() or (
        None,
        [],
    )
    lines_df = materialize(
        raw_df.withColumn("is_top_line", text.eqNullSafe(first_line))
    )
    splits, states_df = _summarize_splits(lines_df)
    split_starts = list(_resolve_split_starts(splits))
    numbered_df = _assign_record_numbers(
        lines_df, states_df, _create_split_lookup(spark, split_starts, _OPENING_LAYOUT)
    )

    def parse_records(condition: Column) -> DataFrame:
        records_df = (
            numbered_df.filter(condition)
            if states_df is None
            else _merge_multiline_records(numbered_df.filter(condition))
        )
        return records_df.select("record_no", _parse_fields(text).alias("fields"))

    # This predicate is implied by is_header, but it can be pushed down to the scan.
    in_header_range = col("start") <= max(
        (split["start"] for split in split_starts if split["in_file"] <= 1), default=0
    )
    common_header = (
        first_fields
        if all(split.opens_with_top_line for split in splits if split.start == 0)
        else None
    )
    header = _resolve_header(
        parse_records(in_header_range & col("is_header")), path, common_header
    )
    fields = col("fields")
    error_message = concat(
        lit(f"{path}: not {len(header)} fields in record "), "record_no"
    )
    validated_fields = when(size(fields) == len(header), fields).otherwise(
        raise_error(error_message)
    )
    return CsvRecords(
        header,
        parse_records(~col("is_header")).select(
            "record_no", validated_fields.alias("fields")
        ),
    )


def read_csv_by_header(
    spark: SparkSession, path: str, *, infer_types: bool = False
) -> DataFrame:
    """Read all header columns as strings or, with ``infer_types``, as the narrowest type that fits all values."""
    records = read_records(spark, path)
    columns = {name: records.field(name) for name in records.header}
    if infer_types and columns:
        data_types = records.rows.agg(
            *map(_infer_narrowest_type, columns.values())
        ).first()
        columns = {
            name: text.cast(data_type)
            for (name, text), data_type in zip(columns.items(), data_types)
        }
    return records.rows.select(
        *(column.alias(name) for name, column in columns.items())
    )


def _infer_narrowest_type(text: Column) -> Column:
    candidates = (
        when(count(text.try_cast(data_type)) == count(text), data_type)
        for data_type in _INFERRED_TYPES
    )
    return coalesce(*candidates, lit("string"))


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read physical lines, with consecutive positions per split and the end state for each initial state."""
    text = col("value")

    def state_after(state: int) -> Column:
        line = concat(lit('"'), text) if state == _INSIDE else text
        has_open_quote = ~is_full_match(line, _CLOSED_LINE)
        return when(text.contains('"'), has_open_quote.cast("int")).otherwise(state)

    return spark.read.text(path, lineSep="\n").select(
        input_file_name().alias("file"),
        input_file_block_start().alias("start"),
        monotonically_increasing_id().alias("position"),
        text,
        (btrim(text, lit(" \t\r")) == "").alias("blank"),
        *(state_after(state).alias(f"after_{state}") for state in _STATES),
    )


def _summarize_splits(lines_df: DataFrame) -> tuple[list[Row], DataFrame | None]:
    """Return one summary row per input split, and the per-line parser states of any non-plain splits.

    Each row has the split's ``last`` position and, indexed by initial state, its record count (``records``)
    and end state (``after``). ``opens_with_top_line`` is true if the split's first line is a complete
    record and equals the first line of the scan.
    """
    position = col("position")
    last_position = F.max("position")
    is_record = ~col("blank") & (col(f"after_{_OUTSIDE}") == _OUTSIDE)
    # If a plain split starts inside a quoted field, every line after the closing line is a record.
    closing_position = coalesce(
        F.min(when(col(f"after_{_INSIDE}") == _OUTSIDE, position)), last_position
    )
    splits = (
        lines_df.groupBy(*_SPLIT)
        .agg(
            every(is_record).alias("is_plain"),
            min_by(is_record & col("is_top_line"), position).alias(
                "opens_with_top_line"
            ),
            last_position.alias("last"),
            array(count("*"), last_position - closing_position).alias("records"),
            array(lit(_OUTSIDE), F.min(f"after_{_INSIDE}")).alias("after"),
        )
        .collect()
    )
    non_plain_splits = {
        split.last: split.asDict() for split in splits if not split.is_plain
    }
    if not non_plain_splits:
        return splits, None
    non_plain_df = lines_df.join(
        _create_split_lookup(
            lines_df.sparkSession, non_plain_splits.values(), _SPLIT_LAYOUT
        ),
        _SPLIT,
    )
    # The last position also identifies a split, so drop the file name, which is often longer than the line.
    states_df = materialize(
        _with_parser_states(non_plain_df.drop(*_SPLIT, "is_top_line"))
    )
    split_ends_df = states_df.groupBy("last").agg(
        array(*(F.max(f"records_{state}") for state in _STATES)).alias("records"),
        array(*(max_by(f"after_{state}", position) for state in _STATES)).alias(
            "after"
        ),
    )
    corrected_splits = [
        Row(**(non_plain_splits[end.last] | end.asDict()))
        for end in split_ends_df.collect()
    ]
    return [split for split in splits if split.is_plain] + corrected_splits, states_df


def _with_parser_states(lines_df: DataFrame) -> DataFrame:
    """Add each line's ``before`` and ``after`` states and running ``records`` count, per initial split state.

    The state after a line is the state from the most recent reset (or the initial state if there was
    none), toggled once for each toggling line since.
    """
    split_window = Window.partitionBy("last").orderBy("position")
    running_window = split_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    from_outside = col(f"after_{_OUTSIDE}")
    from_inside = col(f"after_{_INSIDE}")
    toggle_count = col("flips")
    last_reset = last(
        when(from_outside == from_inside, from_outside + toggle_count), ignorenulls=True
    )

    def count_records(initial_state: int) -> Column:
        return count_if(
            (col(f"before_{initial_state}") == _OUTSIDE) & ~col("blank")
        ).over(running_window)

    after_columns = {
        f"after_{state}": (coalesce("setting", lit(state)) + toggle_count) % 2
        for state in _STATES
    }
    before_columns = {
        f"before_{state}": lag(f"after_{state}", 1, state).over(split_window)
        for state in _STATES
    }
    return (
        lines_df.withColumn(
            "flips", count_if(from_outside > from_inside).over(running_window)
        )
        .withColumn("setting", last_reset.over(running_window))
        .withColumns(after_columns)
        .withColumns(before_columns)
        .withColumns({f"records_{state}": count_records(state) for state in _STATES})
        .drop("flips", "setting")
    )


def _resolve_split_starts(splits: Iterable[Row]) -> Iterator[dict]:
    """Yield each split's initial state (``opening``) and record offsets: ``in_file`` and the global ``offset``.

    In a plain split, every line after position ``base`` is a record.
    """
    file_record_offset = 0
    for file, file_splits in groupby(
        sorted(splits, key=itemgetter(*_SPLIT)), itemgetter("file")
    ):
        state, record_count = _OUTSIDE, 0
        for split in file_splits:
            yield {
                "file": file,
                "start": split.start,
                "last": split.last,
                "is_plain": split.is_plain,
                "opening": state,
                "in_file": record_count,
                "offset": file_record_offset + record_count - 1,
                "base": split.last - split.records[state],
            }
            state, record_count = (
                split.after[state],
                record_count + split.records[state],
            )
        if state == _INSIDE:
            raise ValueError(f"{file}: a quoted field is never closed")
        file_record_offset += max(record_count - 1, 0)


def _create_split_lookup(
    spark: SparkSession, rows: Iterable[dict], schema: str
) -> DataFrame:
    """Create a broadcast lookup table with at most one row per input split."""
    path = f"{scratch.new_scratch_path(spark, 'splits')}/splits.json"
    FileSystem(spark, path).create_text(path, "\n".join(map(json.dumps, rows)))
    return broadcast(spark.read.schema(schema).json(path))


def _assign_record_numbers(
    lines_df: DataFrame, states_df: DataFrame | None, split_starts_df: DataFrame
) -> DataFrame:
    """Add each line's record number and flag single-line records. Blank lines outside quotes are dropped."""

    def number_lines(
        df: DataFrame, record_count: Column, is_complete: Column
    ) -> DataFrame:
        return df.select(
            *_SPLIT,
            "position",
            "value",
            (col("offset") + record_count).alias("record_no"),
            (col("in_file") + record_count == 1).alias("is_header"),
            is_complete.alias("is_whole"),
        )

    def select_by_initial_state(name: str) -> Column:
        outside, inside = (col(f"{name}_{state}") for state in _STATES)
        return when(col("opening") == _INSIDE, inside).otherwise(outside)

    plain_record_count = greatest(col("position") - col("base"), lit(0))
    plain_df = number_lines(
        lines_df.join(split_starts_df, _SPLIT).filter("is_plain"),
        plain_record_count,
        plain_record_count > 0,
    )
    if states_df is None:
        return plain_df
    state_before, state_after, record_count = map(
        select_by_initial_state, ("before", "after", "records")
    )
    non_plain_df = states_df.join(split_starts_df, "last").filter(
        (state_before == _INSIDE) | ~col("blank")
    )
    return plain_df.union(
        number_lines(
            non_plain_df,
            record_count,
            (state_before == _OUTSIDE) & (state_after == _OUTSIDE),
        )
    )


def _parse_fields(record: Column) -> Column:
    return split_fields(
        when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(record)
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    sorted_lines = sort_array(collect_list(struct("start", "position", "value")))
    lines_by_record = lines_df.filter("NOT is_whole").groupBy("file", "record_no")
    multiline_df = lines_by_record.agg(
        array_join(sorted_lines["value"], "\n").alias("value")
    ).drop("file")
    return lines_df.filter("is_whole").select("record_no", "value").union(multiline_df)


def _resolve_header(
    headers_df: DataFrame, path: str, common_header: list[str] | None
) -> list[str]:
    """Return the header shared by all part files, scanning ``headers_df`` only if ``common_header`` is None."""
    min_header = max_header = common_header
    if common_header is None:
        min_header, max_header = headers_df.agg(
            F.min("fields"), F.max("fields")
        ).first()
    if min_header != max_header:
        raise ValueError(
            f"{path}: the parts have different headers, {min_header} and {max_header}"
        )
    if any("\r" in name.replace("\r\n", "") for name in min_header or ()):
        raise ValueError(f"{path}: lines must end in LF or CRLF")
    return min_header or []
