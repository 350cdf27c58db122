"""Tests for the CLI. Each invocation uses a unique catalog prefix to simulate a new process."""

import uuid

import pytest

from tests.building import trip, write
from tripmart.cli import main
from tripmart.queries.catalog import all_queries


@pytest.fixture
def zones_csv(tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text(
        'LocationID,Borough,Zone,service_zone\n1,"North","Harbour","Boro Zone"\n'
    )
    return path


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Provide a CLI runner for one warehouse that returns (exit code, stdout without spaces)."""

    def run_command(name, *options):
        prefix = f"cli_{uuid.uuid4().hex[:8]}"
        prefixed_options = [
            str(option).replace("trips_", f"{prefix}_") for option in options
        ]
        exit_code = main(
            [
                name,
                "--warehouse",
                str(tmp_path / "warehouse"),
                "--prefix",
                prefix,
                *prefixed_options,
            ]
        )
        return exit_code, capsys.readouterr().out.replace(" ", "")

    return run_command


def test_builds_and_queries_warehouse_end_to_end(
    command, landing, zones_csv, awkward_dir
):
    def check_output(*args):
        exit_code, output = command(*args)
        assert exit_code == 0
        return output

    write(landing / "tripdata_2024-05.parquet", [trip(), trip(), trip("2026-06-01")])
    assert "|2024-05|3|20|1|" in check_output(
        "profile", "--landing", landing, "--months", "2024-05"
    )
    assert "|metrics|pass|2|24.00|" in check_output(
        "run", "--landing", landing, "--zones", zones_csv
    )
    assert "error" not in check_output("check")
    assert "|monthly_trips|2024-05|NULL|2.0|" in check_output("report")
    assert "|3|2|1|1|1|" in check_output(
        "monitor", "--logs", awkward_dir, "--as-of", "2026-02-20"
    )
    assert "|Harbour|" in check_output(
        "sql", "SELECT zone FROM trips_final.zone_analysis"
    )
    assert check_output("unused") == ""

    extended_period = ("--period", "2024-01-01", "2027-01-01")
    assert "|metrics|pass|3|36.00|" in check_output(
        "build", "--zones", zones_csv, *extended_period
    )
    assert len(check_output("unused").splitlines()) == 5


def test_failed_checks_exit_nonzero_until_file_is_corrected(
    command, landing, zones_csv
):
    write(landing / "tripdata_2024-05.parquet", [trip(pulocationid=None)])
    exit_code, output = command("run", "--landing", landing, "--zones", zones_csv)
    assert exit_code == 1 and "|daily|skipped|" in output
    exit_code, output = command("check")
    assert exit_code == 1 and "|raw|pulocationid|not_null|1|error|" in output

    write(landing / "tripdata_2024-05.parquet", [trip(), trip()])
    command("reset")
    assert "|2|2|0|" in command("load", "--landing", landing)[1]
    assert command("check")[0] == 0


def test_incremental_runs_and_on_demand_tables(
    command, landing, zones_csv, awkward_dir
):
    def count_rows(table):
        return command("sql", f"SELECT count(*) FROM trips_{table}")[1].split("|")[3]

    for month in ("2024-05", "2024-06"):
        write(
            landing / f"tripdata_{month}.parquet",
            [trip(f"{month}-01"), trip(fare_amount=0)],
        )
        assert (
            command("run", "--landing", landing, "--zones", zones_csv, "--incremental")[
                0
            ]
            == 0
        )
    assert count_rows("staging.trip_metrics WHERE run_no = 1") == "1"
    assert count_rows("final.daily_summary") == "2"

    assert "|amounts|2|" in command("quarantine")[1]
    command("facts")
    command("sample", "--fraction", "0.5")
    command("stream", "quota_alerts", "--data", awkward_dir)
    row_counts = map(
        count_rows, ("final.fact_trips", "sandbox.dev_sample", "live.quota_alerts")
    )
    assert list(row_counts) == ["2", "4", "9"]


def test_lookup_with_duplicate_id_is_rejected(command, zones_csv):
    assert command("lookup", "--zones", zones_csv)[0] == 0
    zones_csv.write_text(zones_csv.read_text() + '1,"South","Airfield","Airports"\n')
    assert command("lookup", "--zones", zones_csv)[0] == 1
    assert "Airfield" not in command("sql", "SELECT * FROM trips_staging.taxi_zones")[1]


def test_query_writes_full_result(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(["query", "peak_hours", "--data", small_dir, "--output", output_path]) == 0
    )
    assert spark.read.parquet(output_path).count() == 24


def test_lists_all_queries_with_descriptions(capsys):
    main(["queries"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert {name for name, _ in lines} == set(all_queries())


def test_streaming_daily_summary_matches_batch_build(command, landing, zones_csv):
    for month in ("2024-05", "2024-06"):
        write(
            landing / f"tripdata_{month}.parquet",
            [trip(), trip(f"{month}-01", tip_amount=1)],
        )
        command("load", "--landing", landing)
        command("stream", "daily_summary")
    command("build", "--zones", zones_csv)
    columns = "trip_date, trip_count, avg_distance, total_revenue, avg_revenue_per_trip, avg_tip"
    streaming_output, batch_output = (
        command("sql", f"SELECT {columns} FROM trips_{layer}.daily_summary ORDER BY 1")[
            1
        ]
        for layer in ("live", "final")
    )
    assert "|2024-05-06|2|" in batch_output and streaming_output == batch_output


def test_build_options_persist_across_refreshes(command, landing, zones_csv):
    input_args = ("--landing", landing, "--zones", zones_csv)
    rows = [trip(), trip(seconds=10), trip("2026-06-01")]
    write(landing / "tripdata_2024-05.parquet", rows)
    options = ("--period", "2024-01-01", "2027-01-01", "--max-mph", "100")
    assert "|metrics|pass|2|24.00|" in command("run", *input_args, *options)[1]
    write(landing / "tripdata_2024-06.parquet", rows)
    assert "|6|4|2|1|2|" in command("refresh", *input_args)[1]
    assert "|metrics|warn|6|72.00|" in command("run", *input_args, "--max-mph", "0")[1]
    assert command("upkeep", "--keep", "1") == command("unused") == (0, "")
