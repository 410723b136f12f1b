"""Tests for warehouse table round trips and the atomicity of failed or interrupted writes."""

from itertools import count

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, when

from claimdesk.operators.frames import literal_frame
from claimdesk.operators.quality import QualityError, unique_key
from claimdesk.session import session_settings
from claimdesk.sinks.warehouse import WriteMode
from tests.support.comparison import sort_rows, to_sorted_rows
from tests.support.faults import Stopped, stop_at_move
from tests.support.tables import list_parquet_files

SCHEMA = "code string, kind string, n int"
INITIAL_ROWS = [("01", "a", 1), ("01", "b", 2), ("02", None, 3)]
INCOMING_ROWS = [("01", "a", 4), ("02", None, 5), ("03", "a", 6)]
EXPECTED_ROWS_BY_MODE = {
    WriteMode.OVERWRITE: INCOMING_ROWS,
    WriteMode.APPEND: sort_rows(INITIAL_ROWS + INCOMING_ROWS),
    WriteMode.REPLACE_PARTITIONS: sort_rows([("01", "b", 2), *INCOMING_ROWS]),
}


def test_partition_values_round_trip(spark, warehouse):
    rows = [
        ("0087", "a/b: c, d=1%", 1),
        ("0087 ", "l'été [*]", 2),
        ("87", None, 3),
        ("87", "%2F", 4),
    ]
    warehouse.table("t", ["code", "kind"]).write(
        literal_frame(spark, [*rows, ("1", "", 5)], SCHEMA)
    )
    reopened_table = warehouse.table("t")
    assert reopened_table.partition_by == ("code", "kind")
    assert to_sorted_rows(reopened_table.read()) == sort_rows([*rows, ("1", None, 5)])


def test_tables_interoperate_with_plain_parquet(spark, warehouse):
    warehouse_table = warehouse.table("ours", ["kind"])
    plain_parquet_table = warehouse.table("theirs")
    warehouse_table.write(literal_frame(spark, INITIAL_ROWS, SCHEMA))
    literal_frame(spark, INITIAL_ROWS, SCHEMA).write.partitionBy("code").parquet(
        plain_parquet_table.folder
    )
    assert (
        to_sorted_rows(
            spark.read.parquet(warehouse_table.folder).select("code", "kind", "n")
        )
        == INITIAL_ROWS
    )
    assert (
        to_sorted_rows(plain_parquet_table.read().select("code", "kind", "n"))
        == INITIAL_ROWS
    )


def test_empty_table_preserves_columns(spark, warehouse):
    table = warehouse.table("t", ["code"])
    table.write(literal_frame(spark, [], SCHEMA))
    assert (table.read().columns, table.read().count()) == (["code", "kind", "n"], 0)


def test_failed_quality_check_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("t")
    table.write(literal_frame(spark, INITIAL_ROWS, SCHEMA), notes={"version": 1})
    files_before = list_parquet_files(table.folder)
    with pytest.raises(QualityError):
        table.write(
            literal_frame(spark, INCOMING_ROWS, SCHEMA),
            checks=[unique_key("kind")],
            notes={"version": 2},
        )
    assert (list_parquet_files(table.folder), table.notes()) == (
        files_before,
        {"version": 1},
    )


@pytest.mark.parametrize("mode", list(WriteMode))
def test_write_is_atomic_when_interrupted_at_any_rename(spark, warehouse, mode):
    for moves_before_failure in count():
        table = warehouse.table(f"t{moves_before_failure}", ["code", "kind"])
        table.write(literal_frame(spark, INITIAL_ROWS, SCHEMA), notes={"version": 1})
        try:
            with stop_at_move(moves_before_failure):
                table.write(
                    literal_frame(spark, INCOMING_ROWS, SCHEMA),
                    mode,
                    notes={"version": 2},
                )
            break
        except Stopped:
            expected = (
                (INITIAL_ROWS, {"version": 1})
                if moves_before_failure == 0
                else (EXPECTED_ROWS_BY_MODE[mode], {"version": 2})
            )
            assert (to_sorted_rows(table.read()), table.notes()) == expected
            table.finish_pending()
            assert (to_sorted_rows(table.read()), table.notes()) == expected
    assert moves_before_failure > 2
    assert to_sorted_rows(table.read()) == EXPECTED_ROWS_BY_MODE[mode]


def test_task_retries_do_not_duplicate_rows(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The task is lost.")

    df = spark.range(100_000, numPartitions=2)
    table = warehouse.table("t")
    table.write(df.mapInArrow(fail_first_attempt, df.schema), checks=[unique_key("id")])
    assert table.read().count() == 100_000


def test_table_can_be_rewritten_from_itself_after_interrupted_append(spark, warehouse):
    table = warehouse.table("t", ["code"])
    table.write(literal_frame(spark, INITIAL_ROWS, SCHEMA))
    with stop_at_move(2), pytest.raises(Stopped):
        table.write(literal_frame(spark, INCOMING_ROWS, SCHEMA), WriteMode.APPEND)
    table.write(
        table.read().withColumn("n", col("n") * 10), WriteMode.REPLACE_PARTITIONS
    )
    assert to_sorted_rows(table.read()) == [
        (code, kind, n * 10)
        for code, kind, n in EXPECTED_ROWS_BY_MODE[WriteMode.APPEND]
    ]


def test_staged_rewrite_is_rejected_after_concurrent_append(spark, warehouse):
    table = warehouse.table("t", ["code"])
    table.write(literal_frame(spark, INITIAL_ROWS, SCHEMA))
    staged_rewrite = table.stage(table.read())
    warehouse.table("t").write(
        literal_frame(spark, INCOMING_ROWS, SCHEMA), WriteMode.APPEND
    )
    with pytest.raises(RuntimeError, match="another writer"):
        table.commit(staged_rewrite, WriteMode.REPLACE_PARTITIONS)
    assert to_sorted_rows(table.read()) == EXPECTED_ROWS_BY_MODE[WriteMode.APPEND]


def test_overwrite_retains_replaced_files(spark, warehouse):
    table = warehouse.table("t")
    table.write(literal_frame(spark, INITIAL_ROWS, SCHEMA))
    replaced_file_names = {file.name for file in list_parquet_files(table.folder)}
    table.write(literal_frame(spark, INCOMING_ROWS, SCHEMA))
    assert replaced_file_names < {
        file.name for file in list_parquet_files(warehouse.folder)
    }


def test_append_allows_new_columns_but_rejects_partitioning_or_type_changes(
    spark, warehouse
):
    table = warehouse.table("t", ["code"])
    table.write(literal_frame(spark, [("01", 1)], "code string, n int"), notes={"a": 1})
    table.write(
        literal_frame(spark, [("01", "x", 2)], SCHEMA), WriteMode.APPEND, notes={"b": 2}
    )
    assert (to_sorted_rows(table.read()), table.notes()) == (
        [("01", 1, None), ("01", 2, "x")],
        {"a": 1, "b": 2},
    )
    with pytest.raises(ValueError, match="partitioned by"):
        warehouse.table("t", ["kind"]).write(
            literal_frame(spark, INCOMING_ROWS, SCHEMA), WriteMode.APPEND
        )
    with pytest.raises(ValueError, match="holds the column n:int"):
        table.write(
            literal_frame(spark, [("01", "many")], "code string, n string"),
            WriteMode.APPEND,
        )


def test_skewed_partition_is_written_by_multiple_tasks(spark, warehouse):
    code_col = when(col("id") % 3 > 0, "hot").otherwise("cold")
    skewed_df = spark.range(200_000, numPartitions=8).withColumn("code", code_col)
    table = warehouse.table("t", ["code"])
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        table.write(skewed_df)
    assert len(list_parquet_files(f"{table.folder}/code=hot")) >= 4
