"""Tests for user-defined metric catalogs, which must respect the reporting date and isolate failures."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from lendpulse.cli import main
from lendpulse.dashboard.catalog import Metric
from lendpulse.sources.schemas import CALL_CENTER, LENDING
from tests.support import AS_OF, make_records, write_input_tables

ROW_COUNT_SQL = (
    "SELECT :as_of AS label, count(*) AS value FROM IDENTIFIER(:table); -- any relation"
)
PAYMENT_COUNT_METRIC = Metric(
    "own",
    "paid",
    LENDING,
    ROW_COUNT_SQL,
    dated_by={"payments": "effective_at"},
    parameters={"table": "payments"},
)
CALL_COUNT_METRIC = Metric(
    "own", "called", CALL_CENTER, ROW_COUNT_SQL, parameters={"table": "calls"}
)


@pytest.fixture
def folder(spark, tmp_path):
    timestamps = [
        "2021-06-01",
        "2022-02-23 23:59:59",
        "2022-02-24",
        "2022-03-03 23:59:59",
        "2022-03-04",
        None,
    ]
    return write_input_tables(
        tmp_path / "tables", payments=make_records("effective_at", *zip(timestamps))
    )


def read_published_series(path):
    return {
        name: [*series.values()]
        for name, series in json.loads(Path(path).read_text())["own"].items()
    }


def test_refresh_publishes_configured_metrics(folder, tmp_path):
    settings = {
        "sources": dict.fromkeys([LENDING, CALL_CENTER], {"folder": folder}),
        "metrics": [vars(PAYMENT_COUNT_METRIC)],
    }
    (tmp_path / "config.json").write_text(json.dumps(settings))
    assert (
        main(
            [
                "refresh",
                f"--config={tmp_path}/config.json",
                f"--dashboard={tmp_path}",
                f"--as-of={AS_OF}",
            ]
        )
        == 0
    )
    assert read_published_series(tmp_path / "dashboard.json") == {
        "paid": [[str(AS_OF)], [2]]
    }
