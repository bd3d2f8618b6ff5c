"""Parallel reader for CSV files of any size whose quoted fields may contain line breaks.

Spark reads a multiline CSV file in one task, because it cannot tell whether an input split starts
inside quotes. However, few lines can open or close a quoted field. Only those are sorted and paired
to find record boundaries, which avoids shuffling the remaining lines. The resulting records do not
depend on file size or split boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from vigia.functions.parsing import LENIENT_FIELD_PATTERN, QUOTED_TEXT_PATTERN
from vigia.operators.folds import window_max, total
from vigia.operators.joins import lookup_join
from vigia.operators.ordered import OrderedGroups
from vigia.sources.scratch import materialize, materialize_with_metrics

# A quoted field that spans more lines than this is treated as unterminated.
MAX_RECORD_LINES = 10_000

# Classify a line's final quote state, assuming it starts either a record or inside a quoted field.
_UNTERMINATED_RECORD_PATTERN = (
    rf'(?:(?:{LENIENT_FIELD_PATTERN}),)*+"{QUOTED_TEXT_PATTERN}'
)
_OPENS_QUOTE_PATTERN = rf"\A{_UNTERMINATED_RECORD_PATTERN}\z"
_CONTINUES_QUOTE_PATTERN = (
    rf'\A{QUOTED_TEXT_PATTERN}(?:",{_UNTERMINATED_RECORD_PATTERN})?\z'
)
_CLOSES_QUOTE_PATTERN = (
    rf'\A{QUOTED_TEXT_PATTERN}"(?:,(?:{LENIENT_FIELD_PATTERN}))*+\r?\z'
)


def split_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the `file` and `text` of each non-empty record, excluding file headers.

    Records end in LF or CRLF. A quoted field extends to the next unescaped quote, provided that
    quote ends a field and is within `MAX_RECORD_LINES`. Otherwise its first line is emitted as a
    separate, malformed record and the following lines are parsed independently of it.
    """
    lines_df, opening_line_count = _read_numbered_lines(spark, paths)
    records_df = _merge_multiline_records(lines_df) if opening_line_count else lines_df
    text = col("text")
    text_without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    return records_df.filter(
        (col("line") > col("header")) & ~text.isin("", "\r")
    ).select("file", text_without_cr.alias("text"))


def _read_numbered_lines(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the numbered physical lines and the count of those that can open a quoted field.

    Each row also has the line number of its file's header in `header`.
    """
    text = col("value")

    def matches_quote_pattern(pattern: str) -> Column:
        return text.contains('"') & text.rlike(pattern)

    lines_df, metrics = materialize_with_metrics(
        spark.read.text(list(paths), lineSep="\n").select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("row"),
            text.alias("text"),
            text.isin("", "\r").alias("is_empty"),
            (octet_length(text) - octet_length(replace(text, lit(",")))).alias(
                "commas"
            ),
            matches_quote_pattern(_OPENS_QUOTE_PATTERN).alias("can_open"),
            matches_quote_pattern(_CLOSES_QUOTE_PATTERN).alias("can_close"),
        ),
        "csv-lines",
        openings=count_if("can_open"),
    )
    file_window = Window.partitionBy("file")
    preceding_line_count = F.sum("lines").over(file_window.orderBy("split")) - col(
        "lines"
    )
    splits_df = (
        lines_df.groupBy("file", "split")
        .agg(
            count("*").alias("lines"),
            F.min("row").alias("first_row"),
            F.min(when(~col("is_empty"), col("row"))).alias("first_filled_row"),
            F.round(avg("commas")).alias("usual_commas"),
        )
        .withColumn("offset", preceding_line_count - col("first_row"))
        .withColumn(
            "header", F.min(col("first_filled_row") + col("offset")).over(file_window)
        )
        .select("file", "split", "offset", "header", "usual_commas")
    )
    line_number = (col("row") + col("offset")).alias("line")
    numbered_df = lookup_join(
        lines_df, materialize(splits_df, "csv-splits"), ["file", "split"]
    )
    is_irregular = (
        col("can_open") | col("can_close") | (col("commas") < col("usual_commas"))
    )
    output_columns = (
        "header",
        "text",
        "can_open",
        "can_close",
        is_irregular.alias("is_odd"),
    )
    return numbered_df.select("file", line_number, *output_columns), metrics["openings"]


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge physical lines into one row per record, keyed by its first line number.

    Nearly all lines of a multiline record are flagged as irregular (`is_odd`), so the regular lines
    only need to be joined to a very small lookup table.
    """
    spans_df = _find_multiline_record_lines(lines_df)
    join_keys = ["file", "line"]
    irregular_df = materialize(
        lookup_join(lines_df.filter("is_odd"), spans_df, join_keys), "csv-odd-lines"
    )
    unmatched_spans_df = materialize(
        spans_df.join(irregular_df, join_keys, "left_anti"), "csv-spans"
    )
    tagged_df = irregular_df.unionByName(
        lookup_join(lines_df.filter(~col("is_odd")), unmatched_spans_df, join_keys)
    )
    sorted_lines = sort_array(collect_list(struct("line", "text")))
    multiline_df = (
        tagged_df.filter(col("first_line").isNotNull())
        .groupBy("file", "first_line", "header")
        .agg(array_join(sorted_lines["text"], "\n"))
    )
    single_line_df = tagged_df.filter(col("first_line").isNull())
    return single_line_df.select("file", "line", "header", "text").union(multiline_df)


def _find_multiline_record_lines(lines_df: DataFrame) -> DataFrame:
    """Map each line of a multiline record to that record's `first_line`."""
    can_open = col("can_open")
    can_close = col("can_close")
    line = col("line")
    boundaries_df = lines_df.filter(can_open | can_close).select(
        "file",
        line,
        can_open,
        can_close,
        col("text").rlike(_CONTINUES_QUOTE_PATTERN).alias("can_stay"),
    )
    # A line that can both open and close a quote toggles the quote state; any other line sets it.
    is_toggle = can_open & can_close
    toggle_count = zeroifnull("reversals")
    explicit_state = when(
        ~is_toggle, struct(line, can_open, toggle_count.alias("reversals"))
    )
    is_state_inverted = (toggle_count - zeroifnull("setting.reversals")) % 2 == 1
    in_quotes = coalesce("setting.can_open", lit(False)) != is_state_inverted
    starts_record = can_open & ~(in_quotes & (can_close | col("can_stay")))
    spans_df = (
        OrderedGroups.of(materialize(boundaries_df, "csv-edges"), "file")
        .with_preceding(["line"], reversals=total(is_toggle.cast("int")))
        .with_preceding(["line"], setting=window_max(explicit_state))
        .with_preceding(["line"], first_line=window_max(when(starts_record, line)))
        .rows()
        .filter(in_quotes & can_close & (line - col("first_line") < MAX_RECORD_LINES))
        .select(
            "file", "first_line", explode(sequence("first_line", line)).alias("line")
        )
    )
    return materialize(spans_df, "csv-spans")
