import os

import pandas as pd
import pytest
from pyspark.sql.functions import lit, raise_error

from millrace.sources.catalog import ensure_table, replace_table, reset_staging
from millrace.sources.folders import Folder
from millrace.sources.outputs import append_new_rows, replace_output
from millrace.sources.parquet import scan_parquet
from millrace.sources.reports import write_report
from millrace.sources.versioned import BatchId, VersionedTable
from tests.support import (
    assert_rows_equal,
    make_timestamp_ntz,
    day,
    make_df,
    read_report_lines,
    read_job_output,
)

DATED_SCHEMA = "day date, value int"


def inject_failure(df):
    return df.withColumn("value", raise_error("lost midway").cast("int"))


def test_table_can_be_overwritten_from_itself(spark, tmp_path):
    table = VersionedTable(spark, tmp_path).overwrite(spark.range(2))
    original_df = table.read()
    table.overwrite(original_df.selectExpr("id + 10 AS other"))
    assert_rows_equal(VersionedTable(spark, tmp_path).read(), [(10,), (11,)])
    assert_rows_equal(original_df, [(0,), (1,)])
    assert_rows_equal(spark.read.parquet(*table.unused_folders()), original_df)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, "day").overwrite(
        make_df(spark, DATED_SCHEMA, [(day(1), 1)])
    )
    with pytest.raises(Exception, match="lost midway"):
        table.overwrite(inject_failure(table.read()), [day(1)])
    assert_rows_equal(table.read(), [(day(1), 1)])


def test_partition_overwrite_does_not_rewrite_other_partitions(spark, tmp_path):
    rows = [(day(1), 1), (day(2), 2), (day(3), 3), (None, 4)]
    table = VersionedTable(spark, tmp_path, "day").overwrite(
        make_df(spark, DATED_SCHEMA, rows)
    )
    first_partition_dir = table.folders()[0]
    table.overwrite(make_df(spark, DATED_SCHEMA, [(day(2), 20)]), [day(2), day(3)])
    assert_rows_equal(table.read(), [(day(1), 1), (day(2), 20), (None, 4)])
    assert table.partitions() == ["2026-04-01", "2026-04-02", "none"]
    assert table.folders()[0] == first_partition_dir
    assert len(table.read([None, day(9)]).inputFiles()) == 1


def test_write_rejects_schema_and_partition_mismatches(spark, tmp_path):
    df = make_df(spark, DATED_SCHEMA, [(day(1), 1)])
    table = VersionedTable(spark, tmp_path, "day").overwrite(df)
    with pytest.raises(ValueError, match="outside the partitions"):
        table.overwrite(df, [day(2)])
    with pytest.raises(ValueError, match="expected rows of"):
        table.append(df.withColumn("value", lit("text")))
    with pytest.raises(ValueError, match="with the partition"):
        VersionedTable(spark, tmp_path).append(df)
    assert_rows_equal(table.read(), df)


def test_micro_batch_append_is_idempotent_per_query(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    for batch_id in [
        BatchId("a", 0),
        BatchId("a", 1),
        BatchId("a", 1),
        BatchId("a", 0),
        BatchId("b", 0),
    ]:
        table.append(spark.range(1), batch_id)
    assert table.read().count() == 3


@pytest.mark.parametrize(("partition", "folders"), [(None, 1), ("day", 2)])
def test_repeated_appends_trigger_compaction(
    spark, tmp_path, monkeypatch, partition, folders
):
    monkeypatch.setattr("millrace.sources.versioned.MAX_FOLDERS", 2)
    rows = [(day(2), 0), (day(1), 1), (day(1), 2), (day(1), 2)]
    table = VersionedTable(spark, tmp_path, partition)
    for batch in (rows[:2], rows[2:3], rows[3:]):
        table.append(make_df(spark, DATED_SCHEMA, batch))
    assert len(table.folders()) == folders
    assert_rows_equal(table.read(), rows)


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, tmp_path).read()


def test_second_writer_cannot_overwrite_commit(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.create_text("commit", "first é")
    with pytest.raises(FileExistsError):
        folder.create_text("commit", "second")
    assert folder.read_text("commit") == "first é"


def test_write_report_overwrites_previous_report(spark, tmp_path):
    for lines in (["old"], ["new", None]):
        write_report(
            make_df(spark, "text string", zip(lines)), "text", tmp_path / "report"
        )
    assert_rows_equal(read_report_lines(spark, tmp_path), [("new",)])
    assert_rows_equal(
        spark.read.text(str(tmp_path), recursiveFileLookup=True), [("new",)]
    )


def test_replace_output_supports_self_overwrite_and_preserves_data_on_failure(
    spark, tmp_path
):
    original_df = replace_output(
        make_df(spark, DATED_SCHEMA, [(day(1), 1)]), tmp_path / "out"
    )
    updated_df = replace_output(
        original_df.withColumn("value", lit(2)), tmp_path / "out"
    )
    with pytest.raises(Exception, match="lost midway"):
        replace_output(inject_failure(updated_df), tmp_path / "out")
    assert_rows_equal(read_job_output(spark, tmp_path, "out"), [(day(1), 2)])


def test_append_new_rows_skips_existing_rows_with_nulls(spark, tmp_path):
    for rows in ([(None, 1)], [(None, 1), (None, None)], [(None, None)]):
        append_new_rows(make_df(spark, DATED_SCHEMA, rows), tmp_path / "out")
    assert_rows_equal(
        read_job_output(spark, tmp_path, "out"), [(None, 1), (None, None)]
    )


def test_ensure_table_preserves_rows_and_reset_staging_clears_them(spark, tmp_path):
    df = make_df(spark, "`Serial Number` int", [(1,)])
    assert_rows_equal(
        ensure_table(spark, "kept", df.schema, str(tmp_path / "kept")), []
    )
    df.write.insertInto("kept")
    assert_rows_equal(
        ensure_table(spark, "kept", df.schema, str(tmp_path / "kept")), df
    )
    assert_rows_equal(reset_staging(spark, "kept", df.schema, str(tmp_path)), [])


def test_replace_table_changes_schema_only_on_success(spark, tmp_path):
    replace_table(spark.range(1), "replaced", str(tmp_path))
    df = make_df(spark, DATED_SCHEMA, [(day(1), 1)])
    with pytest.raises(Exception, match="lost midway"):
        replace_table(inject_failure(df), "replaced", str(tmp_path))
    assert_rows_equal(spark.table("replaced"), [(0,)])
    replace_table(df, "replaced", str(tmp_path))
    assert_rows_equal(spark.table("replaced"), df)


def test_replace_table_accepts_relative_path(spark, tmp_path):
    relative_path = os.path.relpath(tmp_path / "a b")
    assert_rows_equal(replace_table(spark.range(1), "relative", relative_path), [(0,)])


def test_scan_parquet_reads_pandas_nanosecond_timestamps(spark, tmp_path):
    path = str(tmp_path / "times.parquet")
    pd.DataFrame(
        {"time": pd.to_datetime(["2026-04-01T01:00:00.000001999"])}
    ).to_parquet(path)
    assert_rows_equal(
        scan_parquet(spark, path, ["time"]), [(make_timestamp_ntz(1, microseconds=1),)]
    )
