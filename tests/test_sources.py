"""Round-trip tests for CSV, databases and stored tables, including interrupted writes."""

from __future__ import annotations

import csv
import random
from dataclasses import replace
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from tests.small_bank import RATE_DOWNLOAD
from tests.support import (
    assert_same_rows,
    at,
    frame,
    get_physical_plan,
    read_csv_records,
)
from vigia.schemas import BIGINT, STRING, columns
from vigia.session import run_concurrently, get_conf_bytes
from vigia.sources import files
from vigia.sources.csv_datasets import (
    MissingInputError,
    read_dataset,
    read_text,
    write_dataset,
)
from vigia.sources.csv_lines import MAX_RECORD_LINES, split_records
from vigia.sources.rate_feed import SOURCE_LABEL, stage_rates
from vigia.sources.scratch import materialize, get_scratch_root, scratch_scope
from vigia.sources.stored import BatchTable, KeyedTable

# Synthetic values that exercise CSV quoting, escaping, encoding and whitespace handling.
SPECIAL_CHAR_VALUES = ["a,b", '"', '""', "\\", '\\"', "#", "ñ😀"]
SPECIAL_CHAR_VALUES += ["a\nb", "a\r\nb", "\r", "\n\n", " ", " a ", "\t"]


def test_csv_preserves_special_chars_and_reads_na_tokens_as_null(spark, tmp_path):
    texts = [*SPECIAL_CHAR_VALUES, "007", "NaT", "x" * 100_000]
    df = frame(
        spark, "text string, n int", [(text, 1) for text in [*texts, "", "N/A", None]]
    )
    assert write_dataset(df, f"{tmp_path}/t.csv") == len(texts) + 3
    result_df = read_dataset(spark, f"{tmp_path}/t.csv", df.schema)
    assert_same_rows(result_df, [(text, 1) for text in [*texts, None, None, None]])


def test_csv_preserves_null_rows_in_single_column_table(spark, tmp_path):
    df = frame(spark, "text string", [("a",), (None,), ("",)])
    assert write_dataset(df, f"{tmp_path}/t.csv") == 3
    assert_same_rows(
        read_dataset(spark, f"{tmp_path}/t.csv"), [("a",), (None,), (None,)]
    )


@pytest.mark.parametrize(
    ("time_of_day", "written"),
    [(True, "2023-03-12 02:30:00.25"), (False, "2023-03-12")],
)
def test_csv_timestamp_format(cluster_like, tmp_path, time_of_day, written):
    df = frame(
        cluster_like, "n int, t timestamp_ntz", [(1, at("2023-03-12 02:30:00.250"))]
    )
    for _ in range(2):
        write_dataset(df, f"{tmp_path}/t.csv", time_of_day=time_of_day)
    assert read_csv_records(tmp_path / "t.csv") == [["1", written]]


def test_csv_writes_nested_values_as_json(spark, tmp_path):
    df = frame(spark, "n int, `tags.all` array<string>", [(1, ["a", None])])
    write_dataset(df, f"{tmp_path}/t.csv")
    assert read_csv_records(tmp_path / "t.csv") == [["1", '["a",null]']]


def test_schema_inference_scans_all_records_and_ignores_na_tokens(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "a,b.c,d,e,f\n" + "1,1,true,1,\n" * 500 + "NA,2.5,FALSE,x,NA\n"
    )
    df = read_dataset(spark, f"{tmp_path}/t.csv")
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "double",
    ]
    assert_same_rows(
        df.distinct(), [(1, 1.0, True, "1", None), (None, 2.5, False, "x", None)]
    )


def test_dataset_without_success_marker_is_rejected(spark, tmp_path):
    (tmp_path / "t.csv").mkdir()
    (tmp_path / "t.csv" / "part-0.csv").write_text("a\n1\n")
    with pytest.raises(MissingInputError):
        read_dataset(spark, f"{tmp_path}/t.csv")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_multiline_csv_is_read_in_parallel(cluster_like, tmp_path, line_end):
    rng = random.Random(5)
    rows = [
        (*("".join(rng.choices(SPECIAL_CHAR_VALUES, k=3)) for _ in "ab"), n)
        for n in range(30_000)
    ]
    with open(tmp_path / "t.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_NONNUMERIC)
        writer.writerows([(), ("a", "b", "n"), *rows[:9], (), *rows[9:]])
    df = read_dataset(
        cluster_like, f"{tmp_path}/t.csv", columns(a=STRING, b=STRING, n=BIGINT)
    )
    assert_same_rows(df, rows)
    assert df.select(spark_partition_id()).distinct().count() > 1


def test_unclosed_quote_affects_only_its_own_line(spark, tmp_path):
    records = ['1,"cut', "2,plain", '3,"two\n\nbreaks"', '4,stray"quote', '5,"ends\n"']
    (tmp_path / "t.csv").write_text("\n".join(["n,text", *records]))
    records_df = split_records(spark, [f"{tmp_path}/t.csv"]).select("text")
    assert_same_rows(records_df, [(record,) for record in records])


def test_unclosed_quote_does_not_merge_lines_beyond_max_record_lines(
    cluster_like, tmp_path
):
    records = ['1,"cut', *["2,plain"] * MAX_RECORD_LINES, '3,TV 32"']
    (tmp_path / "t.csv").write_text("\n".join(["n,text", *records]))
    records_df = split_records(cluster_like, [f"{tmp_path}/t.csv"]).select("text")
    assert_same_rows(records_df, [(record,) for record in records])


@pytest.mark.parametrize(("split", "parts"), [("128m", 0), ("2k", 0), ("2k", 2)])
def test_lenient_parsing_is_independent_of_split_size_and_layout(
    spark, tmp_path, split, parts
):
    # Synthetic records with irregular quoting, missing fields or embedded line breaks.
    records = {
        '1,TV 32" Sol,x': ("1", 'TV 32" Sol', "x"),
        '2,"El" Sol,""': ("2", "El Sol", None),
        "3,short": ("3", "short", None),
        '4,"two\r\nlines","and\n\n5,more,""lines""\n"': (
            "4",
            "two\r\nlines",
            'and\n\n5,more,"lines"\n',
        ),
        '6,7" wide,"\n,"': ("6", '7" wide', "\n,"),
    }
    session = spark.newSession()
    path = tmp_path / "t.csv"
    session.conf.set("spark.sql.files.maxPartitionBytes", split)
    if parts:
        path.mkdir()
        (path / files.SUCCESS_MARKER).touch()
    for file in [path / f"part-{n}.csv" for n in range(parts)] or [path]:
        file.write_bytes(
            "\r\n".join(["a,b,c", *[*records] * (100 // max(parts, 1))]).encode()
        )
    assert_same_rows(read_text(session, str(path)), [*records.values()] * 100)


@pytest.mark.parametrize("record", ["2,one,too many", '2,"never closed'])
def test_corrupt_record_raises_at_any_split_size(spark, cluster_like, tmp_path, record):
    (tmp_path / "t.csv").write_text(
        "\n".join(["n,text", *["1,plain"] * 40_000, record, "3,last"])
    )
    for session in (spark, cluster_like):
        with pytest.raises(
            PySparkException, match=f"unreadable record in .*t.csv: {record}"
        ):
            read_text(session, f"{tmp_path}/t.csv").filter("n = '3'").count()


def test_native_and_fallback_csv_readers_return_same_rows(spark, tmp_path):
    pairs = [
        (a + b, b) for a in [*SPECIAL_CHAR_VALUES, ""] for b in SPECIAL_CHAR_VALUES
    ] + [(None, None)]
    write_dataset(
        frame(spark, "a string, b string", pairs).repartition(3), f"{tmp_path}/t.csv"
    )
    native_df = read_text(spark, f"{tmp_path}/t.csv")
    (tmp_path / "t.csv" / "added.csv").write_text("a,b\n")
    fallback_df = read_text(spark, f"{tmp_path}/t.csv")
    assert "FileScan csv" in get_physical_plan(
        native_df
    ) and "FileScan csv" not in get_physical_plan(fallback_df)
    assert_same_rows(native_df, pairs)
    assert_same_rows(fallback_df, pairs)


def test_stage_rates_cleans_sorts_and_labels_download(spark, tmp_path):
    (tmp_path / "download.csv").write_bytes(RATE_DOWNLOAD)
    assert stage_rates(spark, f"{tmp_path}/download.csv", f"{tmp_path}/rates.csv") == 2
    assert read_csv_records(tmp_path / "rates.csv") == [
        ["2022-01-03", "20.0", SOURCE_LABEL],
        ["2022-02-01", "16.0", SOURCE_LABEL],
    ]
    with pytest.raises(MissingInputError):
        stage_rates(spark, f"{tmp_path}/absent.csv", f"{tmp_path}/rates.csv")


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    def make_df(*rows):
        return frame(spark, "key bigint, value string", rows)

    table = KeyedTable(spark, str(tmp_path), make_df().schema, ["key"], compact_after=3)
    assert not table.exists() and table.read().isEmpty()
    table.replace(make_df((1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")))
    table.upsert(
        make_df((1, "x"), (4, "y"), (4, "z")), removing=make_df((2, None), (1, None))
    )
    snapshot_df = table.read()
    for _ in range(2):
        table.upsert(make_df((2, "back")), removing=make_df((4, None)))
        assert_same_rows(table.read(), [(1, "x"), (2, "back"), (3, "c"), (None, "d")])
    assert len(table.superseded_folders()) == 4
    assert_same_rows(snapshot_df, [(1, "x"), (3, "c"), (4, "y"), (4, "z"), (None, "d")])


def test_stored_tables_ignore_uncommitted_writes(spark, tmp_path):
    keyed_table = KeyedTable(spark, f"{tmp_path}/keyed", spark.range(1).schema, ["id"])
    batch_table = BatchTable(spark, f"{tmp_path}/appended", keyed_table.schema)
    keyed_table.replace(spark.range(1))
    batch_table.append(spark.range(1), 0)
    for uncommitted_dir in ("keyed/000000002-full", "appended/batch-000000001"):
        write_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
        spark.range(5, 9).write.options(**write_options).parquet(
            f"{tmp_path}/{uncommitted_dir}"
        )
    assert keyed_table.read().collect() == batch_table.read().collect() == [(0,)]

    keyed_table.upsert(spark.range(1, 2))
    batch_table.append(spark.range(1, 2), 1)
    for table in (keyed_table, batch_table):
        assert_same_rows(table.read(), [(0,), (1,)])


@pytest.mark.parametrize(
    ("text", "size"),
    [("-1", -1), ("77", 77), ("10485760b", 10 << 20), ("2GB", 2 << 30)],
)
def test_get_conf_bytes_parses_size_strings(text, size):
    assert get_conf_bytes(SimpleNamespace(conf={"limit": text}), "limit") == size


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_scratch_root(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def create_scratch_file(_):
        return materialize(spark.range(1, numPartitions=1), "test").inputFiles()[0]

    unscoped_path = create_scratch_file(0)
    with scratch_scope(spark):
        scoped_paths = run_concurrently(spark, create_scratch_file, range(2), workers=2)
        assert all(files.exists(spark, path) for path in scoped_paths)
    assert files.exists(spark, unscoped_path)
    assert not any(files.exists(spark, path) for path in scoped_paths)
