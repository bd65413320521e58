"""Tests for managing tables and views in the Spark catalog."""

import pytest

from farelake.operators.frames import local_rows
from farelake.sinks import catalog
from tests.support import list_data_files, collect_sorted_rows


@pytest.fixture
def frame(spark):
    return lambda *rows: local_rows(spark, rows, "part string, number int")


def test_replace_drops_old_partitions_but_insert_overwrite_keeps_them(
    spark, schema, frame
):
    table = f"{schema}.numbers"
    catalog.replace_table(frame(("gone", 0)), table, ["part"])
    catalog.replace_table(frame(("a", 1), ("b", 2), (None, 3)), table, ["part"])
    catalog.insert_into(frame(("b", 4), (None, 5)), table, overwrite=True)
    assert collect_sorted_rows(spark.table(table), "part", "number") == [
        ("a", 1),
        ("b", 4),
        (None, 5),
    ]


def test_failed_replace_preserves_existing_table(spark, schema, frame):
    table = f"{schema}.numbers"
    catalog.replace_table(frame(("a", 1)), table, ["part"])
    failing_df = (
        frame(("b", 2))
        .repartition(1)
        .selectExpr("part", "int(raise_error('broken')) AS number")
    )
    with pytest.raises(Exception, match="broken"):
        catalog.replace_table(failing_df, table, ["part"])
    assert collect_sorted_rows(spark.table(table), "part", "number") == [("a", 1)]


def test_replace_table_ignores_and_preserves_orphan_files(
    spark, tmp_path, schema, frame
):
    frame(("left", 0)).write.parquet(str(tmp_path / "schema/numbers"))
    orphan_files = list_data_files(tmp_path)
    for number in (1, 2):
        catalog.replace_table(frame(("a", number)), f"{schema}.numbers")
        assert collect_sorted_rows(spark.table(f"{schema}.numbers")) == [("a", number)]
    assert orphan_files < list_data_files(tmp_path)


def test_create_table_preserves_existing_rows_and_comments(spark, schema, frame):
    table = f"{schema}.numbers"
    for number in (1, 2):
        catalog.create_table(frame(), table, ["part"], {"number": "The row's number"})
        catalog.insert_into(frame(("a", number)), table)
    assert collect_sorted_rows(spark.table(table)) == [(1, "a"), (2, "a")]
    assert spark.table(table).schema["number"].metadata["comment"] == "The row's number"


def test_drop_relations_preserves_external_files_and_temp_views(
    spark, tmp_path, schema, frame
):
    frame(("a", 1)).write.parquet(str(tmp_path / "it's here"))
    frame().createOrReplaceTempView("passing")
    catalog.create_external_table(
        spark, f"{schema}.outside", str(tmp_path / "it's here"), "number int"
    )
    catalog.create_view(spark, f"{schema}.seen", f"SELECT * FROM {schema}.outside")
    assert collect_sorted_rows(spark.table(f"{schema}.seen")) == [(1,)]

    dropped = catalog.drop_relations(spark, [schema, "no_such_schema"])
    assert dropped == [(schema, "seen", "view"), (schema, "outside", "table")]
    assert catalog.list_relations(spark, [schema]) == []
    assert list_data_files(tmp_path / "it's here") and spark.catalog.dropTempView(
        "passing"
    )
