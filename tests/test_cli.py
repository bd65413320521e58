"""Tests for the CLI, run in-process against the test Spark session."""

import re
from pathlib import Path

import pytest

from farelake import cli
from farelake.commands import COMMANDS
from farelake.feeds import GREEN, YELLOW
from tests.awkward_tables import LOOKUPS
from tests.support import collect_sorted_rows, make_trip, write_csv, write_table

README = (Path(__file__).parents[1] / "README.md").read_text()


@pytest.fixture
def farelake(spark, monkeypatch, tmp_path):
    """Return a function that runs a CLI command, expanding ``~`` to the test's temporary directory."""
    monkeypatch.setattr(cli, "get_session", lambda master, settings: spark)
    return lambda line: cli.main(line.replace("~", str(tmp_path)).split())


def test_readme_documents_every_command():
    assert [name for name in COMMANDS if f"`{name}`" not in README] == []


def test_readme_examples_are_valid_commands():
    examples = re.findall(
        r"^farelake (\w.*)$", README.replace("\\\n", ""), re.MULTILINE
    )
    assert examples
    for example in examples:
        cli.build_parser().parse_args(example.split())


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("lake-ingest --source in", "--lake-root"),
        ("lake-ingest --source in --lake-root out --feeds blue", "blue"),
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(capsys, line, complaint):
    with pytest.raises(SystemExit):
        cli.main(line.split())
    assert complaint in capsys.readouterr().err


def test_end_to_end_csv_to_report(spark, farelake, tmp_path, capsys):
    write_csv(
        tmp_path / "in/yellow_tripdata_2019-01_1.csv.gz", [make_trip(), make_trip()]
    )
    write_csv(
        tmp_path / "in/green_tripdata_2019-01_1.csv.gz",
        [make_trip(GREEN)],
        GREEN.columns,
    )
    farelake(
        "lake-ingest --source ~/in --lake-root ~/lake --feeds yellow --years 2019 2020"
    )
    assert "parquet_bytes" in capsys.readouterr().out
    farelake("report-to-parquet --lake-root ~/lake --year 2019 --output ~/report")
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert collect_sorted_rows(report_df, "service_type", "revenue_monthly_fare") == [
        ("yellow", 14.0)
    ]


def test_end_to_end_csv_to_warehouse_to_analysis(spark, farelake, tmp_path):
    write_csv(
        tmp_path / "in/yellow_tripdata_2019-01_1.csv.gz",
        [make_trip(), make_trip(), make_trip(seconds=60)],
    )
    write_csv(
        tmp_path / "zones.csv",
        ["12,Harbour,N/A,"],
        ["locationid", "borough", "zone", "service_zone"],
    )
    write_csv(tmp_path / "codes.csv", ["1,First"], ["code", "label"])
    farelake("lake-ingest --source ~/in --lake-root ~/lake")
    farelake("lake-to-warehouse --lake-root ~/lake --schema taxi_prod_raw")
    farelake(
        "load-zones --csv-path ~/zones.csv --parquet-path ~/zones --table taxi_prod_raw.taxi_zones"
    )
    prod_args = "--location ~/warehouse --environment prod"
    lookup_args = "--options path=~/codes.csv header=true"
    for lookup in LOOKUPS:
        farelake(
            f"warehouse-bind {prod_args} --source {lookup} --connector csv {lookup_args}"
        )
    farelake(f"warehouse-build {prod_args}")
    farelake(f"warehouse-test {prod_args} --select fct_monthly_zone_revenue --strict")

    for analysis in ("top-zones-by-month", "route-duration-percentiles"):
        farelake(f"{analysis} --tables warehouse://taxi_prod --save-to ~/{analysis}")
        assert collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/{analysis}"), "trips"
        ) == [(2,)]
    mart_df = spark.table("taxi_prod_marts.fct_monthly_zone_revenue")
    assert collect_sorted_rows(
        mart_df, "pickup_zone", "revenue_monthly_total_amount"
    ) == [("N/A", 16.0)]
    with pytest.raises(ValueError, match="needs a folder"):
        farelake("fct-trips --tables warehouse://taxi_prod")


def test_end_to_end_trips_to_topic_to_database(spark, farelake, tmp_path, database):
    write_table(tmp_path, YELLOW.table, [make_trip(), make_trip()])
    farelake("publish-rides --tables ~ --topic ~/topic --quarantine ~/bad")
    consume_command = (
        "consume-rides --job trip-windows --topic ~/topic --folder ~/windows"
    )
    farelake(f"{consume_command} --database {database.url} --save-to ~/saved")
    for windows_df in (
        spark.read.parquet(f"{tmp_path}/saved"),
        database.read("trip_windows"),
    ):
        assert collect_sorted_rows(
            windows_df, "pulocationid", "num_trips", "total_revenue"
        ) == [(12, 2, 16.0)]
