"""Tests for versioned tables and publishing them to the SQL catalog."""

import pytest
from pyspark.sql import functions as F

from polyloom.sources.catalog import (
    Database,
    StagingDatabase,
    call_table_function,
    create_table_function,
    run_sql,
)
from polyloom.sources.table import BatchId, Table
from tests.support.compare import assert_same_rows
from tests.support.plans import get_query_plan

SCHEMA = "part string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, str(tmp_path / "table"), partition_by=["part"], sort_by=["value"]
    )


def test_reopened_table_retains_partitioning_and_committed_batch_ids(
    spark, table, frame
):
    assert table.append(frame(SCHEMA, ("a", 1)), BatchId("loader", 4)) == 1
    reopened = Table(spark, table.folder.uri)
    assert reopened.append(frame(SCHEMA, ("a", 1)), BatchId("loader", 4)) == 0
    assert reopened.append(frame(SCHEMA, ("b", 2)), BatchId("other loader", 0)) == 1
    assert reopened.partitions() == ["part=a", "part=b"]
    assert_same_rows(reopened.read(), [("a", 1), ("b", 2)])


def test_special_partition_values_round_trip(table, frame):
    rows = [("a/b=c", 1), ("007", 2), (None, 3), ("x y*{z}", 4)]
    table.append(frame(SCHEMA, *rows, ("other", 5)))
    table.drop_partitions(["part=other"])
    assert_same_rows(table.read(), rows)


def test_failed_write_leaves_table_unchanged(table, frame):
    table.append(frame(SCHEMA, ("a", 1)))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            table.read().withColumn("value", F.raise_error("broken").cast("int"))
        )
    assert_same_rows(table.refresh().read(), [("a", 1)])


def test_concurrent_writer_fails_on_commit_conflict(spark, table, frame):
    concurrent_writer = Table(spark, table.create(SCHEMA).folder.uri)
    table.append(frame(SCHEMA, ("a", 1)))
    with pytest.raises(FileExistsError):
        concurrent_writer.append(frame(SCHEMA, ("a", 2)))


def test_partition_overwrite_can_empty_partition_and_retains_old_files(
    table, frame, tmp_path
):
    table.append(frame(SCHEMA, ("a", 1), ("b", 2), ("c", 3)))
    table.replace_partitions(frame(SCHEMA, ("a", 9)), ["part=a", "part=b"])
    assert_same_rows(table.read(), [("a", 9), ("c", 3)])
    table.drop_partitions(table.partitions())
    assert (table.read().count(), len(list(tmp_path.rglob("*.parquet")))) == (0, 4)


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(table, frame):
    table.append(frame(SCHEMA, ("a", 1)))
    table.append(frame("part string, note string", ("a", "new")))
    assert_same_rows(table.read(), [("a", 1, None), ("a", None, "new")])
    with pytest.raises(TypeError, match="value"):
        table.append(frame("part string, value string", ("a", "1")))


def test_compaction_merges_files_and_keeps_rows(table, frame):
    table.append(frame(SCHEMA, ("a", 2), ("b", 5)))
    table.append(frame(SCHEMA, ("a", 1)))
    assert_same_rows(table.statistics().drop("size_bytes"), [("a", 2, 2), ("b", 1, 1)])
    table.compact()
    assert_same_rows(table.statistics().drop("size_bytes"), [("a", 2, 1), ("b", 1, 1)])
    assert [row.value for row in table.read(["part=a"]).collect()] == [1, 2]


def test_cleanup_deletes_only_files_written_by_current_run(
    spark, table, frame, tmp_path
):
    table.append(frame(SCHEMA, ("earlier", 1)))
    reopened = Table(spark, table.folder.uri)
    reopened.append(frame(SCHEMA, ("own", 2)))
    reopened.drop_partitions(reopened.partitions())
    [retained_dir] = tmp_path.glob("table/*/part=earlier")
    assert reopened.remove_retired_files() == [f"file:{retained_dir}"]
    assert list(tmp_path.glob("table/*/part=*")) == [retained_dir]


def test_read_supports_partition_pruning_and_predicate_pushdown(table, frame):
    table.append(frame(SCHEMA, ("a", 1)))
    plan = get_query_plan(table.read().filter("part = 'a' AND value > 0"))
    assert (
        "PartitionFilters: [isnotnull(part" in plan and "GreaterThan(value,0)" in plan
    )


def test_publish_exposes_current_table_snapshot(spark, frame, tmp_path):
    database = Database(spark, "publishing_test", str(tmp_path))
    table = database.create_table("items", SCHEMA, ["part"])
    database.publish("items", table)
    assert spark.table("publishing_test.items").count() == 0
    table.append(frame(SCHEMA, ("007", 1), ("8", 2), (None, 3), ("a/b %c", 5)))
    table.replace_partitions(
        frame("part string, value int, note string", ("8", 4, "new")), ["part=8"]
    )
    database.publish("alias", table)
    assert_same_rows(
        spark.sql("SELECT part, value, note FROM publishing_test.alias"), table.read()
    )


def test_publish_never_replaces_managed_table(spark, table, tmp_path):
    database = Database(spark, "managed_test", str(tmp_path / "database"))
    spark.range(1).write.saveAsTable("managed_test.precious")
    with pytest.raises(ValueError, match="not an external table"):
        database.publish("precious", table.create(SCHEMA))


def test_staging_database_never_deletes_preexisting_files(spark, frame, tmp_path):
    Database(spark, "load_test", str(tmp_path / "before"))
    frame(SCHEMA, ("a", 1)).write.saveAsTable("load_test.flat")
    frame(SCHEMA, ("a", 1)).write.partitionBy("part").saveAsTable("load_test.parted")
    original_files = set(tmp_path.rglob("*.parquet"))
    staging_db = StagingDatabase(spark, "load_test", str(tmp_path / "now"))
    with pytest.raises(ValueError, match="this run"):
        staging_db.truncate_table("flat")
    staging_db.drop_table("flat")
    staging_db.drop_table("absent")
    assert {row.table_name for row in staging_db.describe().collect()} == {"parted"}
    staging_db.drop_table("parted")
    assert set(tmp_path.rglob("*.parquet")) == original_files


def test_truncate_and_drop_delete_files_of_partitioned_table_from_current_run(
    spark, frame, tmp_path
):
    staging_db = StagingDatabase(spark, "parted_test", str(tmp_path))
    staging_db.create_table("parted", SCHEMA, partition_by=["part"])
    for clear_table in (staging_db.truncate_table, staging_db.drop_table):
        staging_db.insert("parted", frame(SCHEMA, ("a", 1), (None, 2)))
        assert staging_db.read("parted").count() == 2
        clear_table("parted")
        assert not list(tmp_path.rglob("*.parquet"))


def test_parameter_binding_prevents_sql_injection(spark, frame):
    items = frame(SCHEMA, ("a", 1), ("b", 2))
    injection_payload = "a' OR '1'='1"
    assert_same_rows(
        run_sql(
            spark,
            "SELECT value FROM items WHERE part = :part",
            {"part": "b"},
            items=items,
        ),
        [(2,)],
    )
    assert_same_rows(
        run_sql(spark, "SELECT value FROM items WHERE part = ?", [injection_payload]),
        [],
    )
    function_body = "SELECT value * factor AS scaled FROM items WHERE part = wanted"
    create_table_function(spark, "scaled", "wanted STRING, factor INT", function_body)
    assert_same_rows(spark.sql("SELECT * FROM scaled('b', 10)"), [(20,)])
    assert_same_rows(call_table_function(spark, "scaled", injection_payload, 1), [])
