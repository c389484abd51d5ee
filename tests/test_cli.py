"""End-to-end CLI tests, from argument parsing to stored results."""

import json

import pyarrow.parquet as pq
import pytest

from lendpulse.cli import main
from lendpulse.dashboard.screens import COLUMNS_BY_RELATION
from lendpulse.sources.named import load
from lendpulse.sources.tables import Table
from tests.support import at, make_records, rows_of, write_input_tables


@pytest.fixture
def folder(spark, tmp_path):
    return write_input_tables(
        tmp_path / "tables",
        calls=make_records(
            "call_id call_at campaign peer_account params",
            (1, "2022-03-01", "SALES", "ana", "a:b:days=4"),
        ),
        loans=make_records("loan_id loan_number applied_at", (1, "007", "2022-03-02")),
        leads=[("001", None)],
        agent_roster=[(1, "ana", "Harbor", "2022-01-01")],
    )


@pytest.fixture
def config(folder, tmp_path):
    settings = {
        "sources": {"call_center": {"folder": folder}, "lending": {"folder": folder}},
        "vocabulary": {"loan_campaigns": ["SALES"]},
    }
    (tmp_path / "config.json").write_text(json.dumps(settings))
    return f"--config={tmp_path}/config.json"


def test_refresh_and_publish_update_same_dashboard(config, tmp_path):
    dashboard_arg = f"--dashboard={tmp_path}/board"
    assert (
        main(
            [
                "refresh",
                config,
                dashboard_arg,
                "--as-of=2022-03-03",
                "--language=es",
                "--screens",
                "screen1",
            ]
        )
        == 0
    )
    metric_args = [
        "--source=lending",
        "--label=loan_number",
        "--value=n",
        "--screen=own",
        "--metric=m",
    ]
    query_args = ["SELECT loan_number, :n AS n FROM loans", '--parameters={"n": 2}']
    assert main(["publish", *query_args, config, dashboard_arg, *metric_args]) == 0
    assert json.loads((tmp_path / "board/dashboard.json").read_text()) == {
        "screen1": {"timeToContact": {"labels": ["marzo 1"], "datasets": [4]}},
        "own": {"m": {"labels": ["007"], "datasets": [2]}},
    }


def test_refresh_with_landed_tables_and_lead_service(spark, config, tmp_path):
    common_args = [config, f"--dashboard={tmp_path}/board", "--as-of=2022-03-03"]
    assert (
        main(
            [
                "extract",
                config,
                f"--output={tmp_path}/landed",
                "--catch-up",
                "--only",
                "lending",
                "loans",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "refresh",
                *common_args,
                f"--landed={tmp_path}/landed",
                "--screens",
                "screen1",
                "screen3",
            ]
        )
        == 0
    )
    assert main(["lead-service", *common_args]) == 0
    published = json.loads((tmp_path / "board/dashboard.json").read_text())
    values = {
        metric: series["datasets"] for metric, series in published["screen1"].items()
    }
    assert values == {
        "timeToContact": [4],
        "minutes_to_contact": [None],
        "same_day_percent": [0],
    }
    assert published["screen3"]["calls"] == {"labels": ["Harbor"], "datasets": [1]}
    assert Table(spark, f"{tmp_path}/landed/calls").read().count() == 1


def test_refresh_publishes_site_screen_from_roster(config, tmp_path):
    screen_args = ["--screens", "screen3", "--roster-source=lending"]
    assert (
        main(
            [
                "refresh",
                config,
                f"--dashboard={tmp_path}/board",
                "--as-of=2022-03-03",
                *screen_args,
            ]
        )
        == 0
    )
    published = json.loads((tmp_path / "board/dashboard.json").read_text())
    assert published["screen3"]["calls"] == {"labels": ["Harbor"], "datasets": [1]}


def test_refresh_requires_only_referenced_columns(folder, config, tmp_path, capsys):
    def prune_columns(relation, columns):
        path = f"{folder}/{relation}.parquet"
        pq.write_table(pq.read_table(path, columns=list(columns)), path)

    command = ["refresh", config, f"--dashboard={tmp_path}/board", "--as-of=2022-03-03"]
    for relation, columns in COLUMNS_BY_RELATION.items():
        prune_columns(relation, columns)
    assert main(command) == 0
    assert (
        sum(
            map(
                len,
                json.loads((tmp_path / "board/dashboard.json").read_text()).values(),
            )
        )
        == 15
    )
    prune_columns("borrowers", ["client_id"])
    assert main(command) == 1
    assert "borrowers: column created_at is missing" in capsys.readouterr().err


def test_source_failure_reports_source_name_and_exits_nonzero(spark, tmp_path, capsys):
    (tmp_path / "config.json").write_text(
        json.dumps({"sources": {"lending": {"folder": f"{tmp_path}/absent"}}})
    )
    date_args = ["--first=2022-03-01", "--last=2022-03-03"]
    assert (
        main(
            [
                "backfill",
                f"--config={tmp_path}/config.json",
                f"--history={tmp_path}/history",
                *date_args,
            ]
        )
        == 1
    )
    assert "source 'lending' failed" in capsys.readouterr().err


def test_plain_parquet_leads_must_be_extracted_before_updates(spark, folder, config):
    load_recent_args = ["leads", "load-recent", config, "--as-of=2022-03-03"]
    assert main(load_recent_args) == 1
    assert (
        main(
            ["extract", config, f"--output={folder}", "--only", "call_center", "leads"]
        )
        == 0
    )
    assert main(load_recent_args) == 0
    assert rows_of(load(spark, folder, "leads")) == [
        ("001", None),
        ("007", at("2022-03-02")),
    ]
    assert main(["leads", "clear", config]) == 0
    assert rows_of(load(spark, folder, "leads")) == []


def test_stream_processes_available_data_and_stops(spark, folder, tmp_path):
    assert (
        main(
            [
                "stream",
                "loan_balances",
                f"--folder={folder}",
                f"--output={tmp_path}/job",
            ]
        )
        == 0
    )
    assert Table(spark, f"{tmp_path}/job/balances").exists()


def test_reports_can_be_listed_and_saved(spark, folder, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "call_params_layout" in capsys.readouterr().out
    assert (
        main(
            [
                "run",
                "call_params_layout",
                f"--folder={folder}",
                f"--save={tmp_path}/layout",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/layout").count() == 3
    assert (
        main(["run", "call_params_layout", f"--folder={folder}", "--as-of=2022-03-03"])
        == 1
    )
