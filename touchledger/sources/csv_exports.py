"""Reader for CSV purchase exports with per-file headers.

Spark's CSV source applies one header to a whole folder and does not distinguish empty cells from missing ones.
That distinction determines whether a fallback column is used, so the files are read as text and parsed into
records and cells with built-in expressions.

Every file, compressed or not, is read line by line in Spark's input splits (blocks). A task cannot tell whether
its block starts inside quotes, so it numbers the records for both start states. One summary row per block then
resolves the actual state. Only those rows, the headers and multiline records are exchanged between tasks.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from touchledger.functions.text import ascii_lower
from touchledger.operators.columns import with_columns_no_pushdown
from touchledger.operators.joins import skew_join
from touchledger.storage import folders
from touchledger.storage.task_files import TaskFolder

# The columns that a purchase export may have.
PURCHASE_COLUMNS = (
    "order_id",
    "id",
    "value",
    "amount",
    "event_time",
    "created_at",
    "email",
    "phone",
    "zip",
    "zipcode",
    "currency",
    "ip",
    "ip_address",
    "user_agent",
    "event_source_url",
    "source_url",
    "fbc",
    "fbp",
    "fbclid",
    "utm_source",
)

# Quantifiers are possessive so that cells of any length match without backtracking.
_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
# An opening quote must be the first character of a cell. Elsewhere it is treated as a literal.
_CELL_AFTER_COMMA = rf',((?:"{_INSIDE_QUOTES}")?+[^,]*+)'
_ENDS_IN_QUOTES = rf'\A(?:(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+,)*+"{_INSIDE_QUOTES}\z'

# `filled` is the running count of non-empty lines in a block. For each possible start state, `records` is the
# running count of records started, and `opened` is the value of `filled` at the start of the latest record.
_QUOTE_STATE_SCHEMA = (
    "struct<begins_inside: boolean, ends_inside: boolean, records: long, opened: long>"
)
_LINE_SCHEMA = f"file string, block long, line string, line_no long, filled long, if_outside {_QUOTE_STATE_SCHEMA}, if_inside {_QUOTE_STATE_SCHEMA}"


def scan_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return one row per record with `file`, `record_no` and the twenty purchase columns as strings."""
    records = scan_records(spark, paths).filter("record_no > 0")
    return with_purchase_columns(records).select("file", "record_no", *PURCHASE_COLUMNS)


def scan_records(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return every record with its file's `header` names and its raw `cells`. The header is record 0.

    If a file ends with an unclosed quote, each line of that last record becomes a separate record.
    """
    lines = _assign_record_numbers(
        spark.read.text(paths if isinstance(paths, str) else list(paths), lineSep="\n")
    )
    header_records = _merge_multiline_records(lines.filter("record_no = 0"))
    headers = folders.stored(
        _with_header(header_records, F.col("record")).select("file", "header", "places")
    )
    records = _merge_multiline_records(lines.filter("not alone")).union(
        lines.filter("alone").select("file", "record_no", "line")
    )
    return with_columns_no_pushdown(
        skew_join(records, headers, "file"), cells=_split_cells(F.col("record"))
    ).drop("record")


def with_purchase_columns(records: DataFrame) -> DataFrame:
    """Add the purchase columns to `scan_records` rows: '' for an empty cell, null for a missing one."""
    with_values = with_columns_no_pushdown(
        records,
        _values=F.transform(
            "places", lambda index: _unquote_cell(F.get("cells", index))
        ),
    )
    columns = (
        f"_values[{index}] as {name}" for index, name in enumerate(PURCHASE_COLUMNS)
    )
    return with_values.selectExpr(*records.columns, *columns)


def unpack_exports(
    exports: DataFrame, folder: str, subfolder: Column | None = None
) -> None:
    """Write archived exports (`file_id`, `content`) from the executors, as `<file_id>.csv` in `folder`."""
    folders.make_folder(exports.sparkSession, folder)
    base_uri = F.lit(folders.qualify_path(exports.sparkSession, folder))

    def write_partition(rows: Iterable[Row]) -> None:
        open_folder = cache(TaskFolder)
        for target_uri, file_id, content in rows:
            open_folder(target_uri).write(f"{file_id}.csv", content)

    target_uri = (
        base_uri if subfolder is None else F.concat_ws("/", base_uri, subfolder)
    )
    exports.select(
        target_uri, "file_id", F.col("content").cast("binary")
    ).foreachPartition(write_partition)


def with_file_ids(records: DataFrame) -> DataFrame:
    """Replace the `file` paths written by `unpack_exports` with their `file_id`."""
    file_id = F.substring_index(F.substring_index("file", "/", -1), ".", 1).cast("long")
    return records.withColumn("file", file_id).withColumnRenamed("file", "file_id")


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line_no", "line")))
    return lines.groupBy("file", "record_no").agg(
        F.array_join(sorted_lines["line"], "\n").alias("record")
    )


def _assign_record_numbers(raw_lines: DataFrame) -> DataFrame:
    """Assign each line its record number, and flag single-line records as `alone`."""
    line = F.col("value")
    has_quotes = line.contains('"')
    flagged = raw_lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        line.alias("line"),
        (~line.isin("", "\r")).alias("is_filled"),
        (has_quotes & line.rlike(_ENDS_IN_QUOTES)).alias("opens"),
        (~has_quotes | F.concat(F.lit('"'), line).rlike(_ENDS_IN_QUOTES)).alias(
            "stays_open"
        ),
    )
    lines = folders.stored(flagged.mapInArrow(_number_lines_in_blocks, _LINE_SCHEMA))
    with_block_states = lines.join(
        folders.stored(_compute_block_start_states(lines)), ["file", "block"]
    )

    quote_state = _select_quote_state()
    record_no = F.col("records_before") + quote_state.records - 1
    unclosed_offset = F.col("filled_before") + F.col("filled") - F.col("unclosed_from")
    is_unclosed = F.coalesce(unclosed_offset >= 0, F.lit(False))
    return with_block_states.filter(
        ~F.col("line").isin("", "\r") | (quote_state.begins_inside & ~is_unclosed)
    ).select(
        "file",
        "block",
        "line_no",
        "line",
        (record_no + F.when(is_unclosed, unclosed_offset).otherwise(0)).alias(
            "record_no"
        ),
        (is_unclosed | ~(quote_state.begins_inside | quote_state.ends_inside)).alias(
            "alone"
        ),
    )


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Compute each block's initial quote state, line and record offsets, and the start of any unclosed record in its file."""
    last_line = F.max_by(
        F.struct("filled", "if_outside", "if_inside"), "line_no"
    ).alias("last")
    blocks = (
        lines.groupBy("file", "block").agg(last_line).select("file", "block", "last.*")
    )
    file_window = Window.partitionBy("file").orderBy("block")
    preceding_blocks = file_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(value: Column) -> Column:
        return F.coalesce(F.sum(value.cast("long")).over(preceding_blocks), F.lit(0))

    # A block preserves the quote state, flips it, or resets it to a fixed value. A reset is equivalent to
    # starting the file in whichever state would reach that value through the flips alone.
    opens = F.col("if_outside.ends_inside")
    stays_open = F.col("if_inside.ends_inside")
    implied_start_state = F.when(opens == stays_open, opens != F.col("flipped"))
    begins_inside = F.coalesce(
        F.last(implied_start_state, ignorenulls=True).over(preceding_blocks),
        F.lit(False),
    ) != F.col("flipped")
    quote_state = _select_quote_state()
    last_record_start = F.max(
        F.when(quote_state.records > 0, F.col("filled_before") + quote_state.opened)
    ).over(all_blocks)
    return (
        blocks.withColumns(
            {
                "flipped": sum_preceding(opens & ~stays_open) % 2 == 1,
                "filled_before": sum_preceding(F.col("filled")),
            }
        )
        .withColumn("inside", begins_inside)
        .select(
            "file",
            "block",
            "inside",
            "filled_before",
            sum_preceding(quote_state.records).alias("records_before"),
            F.when(
                F.last(quote_state.ends_inside).over(all_blocks), last_record_start
            ).alias("unclosed_from"),
        )
    )


def _select_quote_state() -> Column:
    return F.when(F.col("inside"), F.col("if_inside")).otherwise(F.col("if_outside"))


def _number_lines_in_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute running counts over each block's lines in read order. A window function would require a shuffle."""
    current_block = None
    for batch in filter(len, batches):
        files = batch["file"].dictionary_encode().indices.to_numpy()
        blocks = batch["block"].to_numpy()
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(files) | np.diff(blocks)) + 1, len(batch)]
        ):
            lines = batch[start:end]
            if current_block != (
                current_block := (lines["file"][0].as_py(), blocks[start])
            ):
                line_no = 0
                nonempty_count = np.zeros(1, dtype=np.int64)
                states = [(False, 0, 0), (True, 0, 0)]
            is_nonempty, opens, stays_open = (
                np.asarray(lines[name]) for name in ("is_filled", "opens", "stays_open")
            )
            nonempty_count = nonempty_count[-1] + np.cumsum(is_nonempty)
            flipped = np.cumsum(opens & ~stays_open) % 2 == 1
            last_reset_index = np.maximum.accumulate(
                np.where(opens == stays_open, np.arange(len(lines)), -1)
            )
            columns = [
                *lines.columns[:3],
                line_no + np.arange(len(lines)),
                nonempty_count,
            ]
            for state_index, (in_quotes, record_count, record_start) in enumerate(
                states
            ):
                ends_inside = (
                    np.append(opens ^ flipped, in_quotes)[last_reset_index] ^ flipped
                )
                begins_inside = np.append(in_quotes, ends_inside[:-1])
                is_new_record = is_nonempty & ~begins_inside
                record_count = record_count + np.cumsum(is_new_record)
                record_start = np.maximum.accumulate(
                    np.where(is_new_record, nonempty_count, record_start)
                )
                fields = dict(
                    begins_inside=begins_inside,
                    ends_inside=ends_inside,
                    records=record_count,
                    opened=record_start,
                )
                columns.append(pa.record_batch(fields).to_struct_array())
                states[state_index] = (
                    ends_inside[-1],
                    record_count[-1],
                    record_start[-1],
                )
            line_no += len(lines)
            yield pa.record_batch(
                columns,
                [
                    "file",
                    "block",
                    "line",
                    "line_no",
                    "filled",
                    "if_outside",
                    "if_inside",
                ],
            )


def _with_header(files: DataFrame, header_record: Column) -> DataFrame:
    """Add the `header` names and purchase column indexes (`places`). Duplicate names use the last occurrence."""
    header_names = F.transform(
        _split_cells(header_record), lambda cell: ascii_lower(_unquote_cell(cell))
    )

    def find_column_index(name: Column) -> Column:
        position_from_end = F.array_position(F.reverse("header"), name)
        return F.when(position_from_end > 0, F.size("header") - position_from_end).cast(
            "int"
        )

    known_columns = F.split(F.lit(",".join(PURCHASE_COLUMNS)), ",")
    return files.withColumn("header", header_names).withColumn(
        "places", F.transform(known_columns, find_column_index)
    )


def _split_cells(record: Column) -> Column:
    without_cr = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    return F.regexp_extract_all(
        F.concat(F.lit(","), without_cr), F.lit(_CELL_AFTER_COMMA), 1
    )


def _unquote_cell(cell: Column) -> Column:
    unquoted = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"') & cell.endswith('"'), unquoted).otherwise(cell)
