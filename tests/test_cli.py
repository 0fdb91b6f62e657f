"""End-to-end CLI tests, from a settings file and raw inputs to published tables."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from storelake.cli import main
from storelake.lake import Lake
from storelake.plans import gold, history, orders, star
from storelake.quality import validation
from storelake.reports import REPORTS, ReportInputs
from storelake.runtime import unique_name
from storelake.settings import load_settings
from storelake.streaming.matching import MATCHES_TABLE
from tests import awkward

SETTINGS_TEMPLATE = """
[lake]
root = "{folder}/lake"
catalog = "spark_catalog"
schemas = {{ bronze = "{name}_b", silver = "{name}_s", gold = "{name}_g" }}
tables = {{ sales_fact = "renamed_facts" }}

[sources]
device_files = {{ path = "{folder}/csv", watch = true }}
sales_messages = {{ path = "{folder}/messages" }}
warehouse = {{ path = "{data_dir}/warehouse_orders.parquet" }}

[spark]
"spark.sql.session.timeZone" = "{zone}"
"""


class Deployment:
    """A test deployment over the edge-case inputs, with sales messages delivered in two batches."""

    def __init__(self, spark, folder, data_dir):
        self.folder = folder
        self.path = folder / "lake.toml"
        time_zone = spark.conf.get("spark.sql.session.timeZone")
        self.path.write_text(
            SETTINGS_TEMPLATE.format(
                folder=folder,
                name=unique_name("cli"),
                data_dir=data_dir,
                zone=time_zone,
            )
        )
        self.settings = load_settings(self.path)
        self.lake = Lake(spark, self.settings.lake)
        awkward.write_csv_files(folder / "csv")

    def deliver(self, batch_index):
        messages = awkward.tables()["sales_messages"][batch_index::2]
        awkward.write_table(
            self.folder / f"messages/{batch_index}.parquet", "sales_messages", messages
        )

    def run(self, command):
        main(["--settings", str(self.path), *command.split()])


@pytest.fixture(scope="module")
def deployment(spark, tmp_path_factory, awkward_dir):
    deployment = Deployment(spark, tmp_path_factory.mktemp("cli"), awkward_dir)
    deployment.deliver(0)
    deployment.run("refresh")
    deployment.run("catch-up")
    deployment.deliver(1)
    deployment.run("catch-up --restatements moved")
    return deployment


@pytest.fixture(scope="module")
def from_raw_inputs(sql):
    """Wrap a query in CTEs that derive the bronze and fact tables from raw messages and CSV lines."""
    return lambda name: f"""
        WITH sales_events AS ({sql["bronze_sales_stream_load"]}),
        device_readings AS ({sql["records_of_lines"]}),
        fact_archive AS (
            SELECT *, ({sql["exact_salesamount"]}) AS sales_amount FROM ({sql["silver_fact_build"]})
        )
        SELECT * FROM ({sql[name]})
    """


def test_gold_check_fails_until_stale_table_is_refreshed(deployment):
    tiers_table = deployment.lake.gold(gold.TIERS_TABLE)
    tiers_table.overwrite(tiers_table.read().filter("month(order_month) != 3"))
    with pytest.raises(SystemExit, match=gold.TIERS_TABLE):
        deployment.run("check gold")
    deployment.run("refresh --layer gold")
    deployment.run("check gold")


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_accepts_lake_tables(deployment, name):
    inputs = ReportInputs(
        deployment.lake, deployment.settings.sources, date(2024, 4, 1)
    )
    assert REPORTS[name](inputs).columns


def test_job_commands_populate_target_tables(deployment, awkward_dir):
    lake = deployment.lake
    for command, table in {
        "stream live-matches": lake.silver(MATCHES_TABLE),
        "load-star current": lake.gold(star.STAR_FACT_TABLE),
        "upsert-orders": lake.silver(orders.CURRENT_ORDERS_TABLE),
        f"backfill {awkward_dir}/fact_archive.parquet": lake.silver(
            history.HISTORY_TABLE
        ),
        f"validate --lines {awkward_dir}/device_csv_lines.parquet": lake.bronze(
            validation.QUARANTINED_LINES_TABLE
        ),
    }.items():
        deployment.run(command)
        assert table.has_rows()


def test_tables_can_be_compacted_and_inspected(deployment, capsys):
    deployment.run("compact bronze sales_events")
    deployment.run("profile bronze sales_events")
    assert capsys.readouterr().out.count("parquet") == 1
    deployment.run("preview gold monthly_store_performance_tiers --rows 2")
    assert "performance_tier" in capsys.readouterr().out
    deployment.run("check bronze")
    assert "null_count" in capsys.readouterr().out


def test_maintenance_commands_forward_arguments_to_jobs(deployment, awkward_dir):
    def capture_job_args(job, command):
        with mock.patch(f"storelake.plans.{job}") as mock_job:
            deployment.run(command)
        return mock_job.call_args.args[1:]

    command = "withdraw --days 2024-06-07 --files a.csv"
    assert capture_job_args("withdrawal.withdraw_loads", command) == (
        [date(2024, 6, 7)],
        ["a.csv"],
    )
    assert capture_job_args("retention.expire_loads", "expire") == ()
    (messages_df,) = capture_job_args("ledger.land_broker_days", "land-days 2000-01-01")
    assert messages_df.isEmpty()
    (requests_df,) = capture_job_args(
        "erasure.erase_customers", f"erase {awkward_dir}/erasure_*"
    )
    assert "customerid" in requests_df.columns


@pytest.mark.parametrize(
    "text", ["", "[lake]\nroot = 'x'\nrot = 'y'", "[lakes]\nroot = 'x'", "["]
)
def test_invalid_settings_exit_with_error(tmp_path, text):
    (tmp_path / "lake.toml").write_text(text)
    with pytest.raises(SystemExit, match="storelake: "):
        main(["--settings", str(tmp_path / "lake.toml"), "refresh"])
