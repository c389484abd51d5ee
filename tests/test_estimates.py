"""Validate sketches against exact results and models against held-out outcomes."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, concat, expr, lit, to_date, when

from lendpulse.cli import discover_reports
from lendpulse.definitions import definition
from lendpulse.jobs.return_sketches import (
    add_to_sketches,
    estimate_returned_loans_by_horizon,
)
from lendpulse.models import (
    agent_segments,
    call_volume,
    charge_off,
    first_default,
    payment_returns,
    risk,
)
from lendpulse.plans import calls, history, leads
from lendpulse.sources.named import load
from lendpulse.sources.tables import Table
from tests.support import (
    AS_OF,
    run_duckdb_query,
    assert_matches_sql,
    make_df,
    make_records,
    rows_of,
    tiny_tasks,
)
from tests.test_definitions import APPROXIMATE_REPORTS


@pytest.fixture(params=["awkward_folder", "large_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(values, estimates, quantiles, tolerance):
    values, max_rank_error = sorted(values), tolerance * len(values) + 1
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        first_rank = bisect_left(values, estimate) + 1
        last_rank = bisect_right(values, estimate)
        assert first_rank <= last_rank
        assert (
            first_rank - max_rank_error
            <= quantile * len(values)
            <= last_rank + max_rank_error
        )


def compute_roc_auc(scored, label_col):
    n_pos = scored[label_col].sum()
    n_neg = (~scored[label_col]).sum()
    return (
        scored.probability.rank()[scored[label_col]].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


@pytest.mark.parametrize("name", sorted(APPROXIMATE_REPORTS))
def test_empty_input_returns_only_zero_filled_rows(spark, empty_folder, name):
    row_counts = {"approx_returned_loans_by_horizon": 120, "call_volume_forecast": 336}
    assert [
        row[-1] for row in discover_reports()[name](spark, empty_folder).collect()
    ] == [0] * row_counts.get(name, 0)


def test_balance_quantiles(spark, folder):
    _, groups = run_duckdb_query(
        folder,
        f"""SELECT date_trunc('month', effective_at)::DATE, status, list(outstanding_total) FROM loan_history
        WHERE effective_at IS NOT NULL AND outstanding_total IS NOT NULL
          AND status IN ({definition("outstanding_statuses")}) GROUP BY ALL""",
    )
    for row, (*key, balances) in zip(
        rows_of(history.run_approx_balance_quantiles(spark, folder)),
        groups,
        strict=True,
    ):
        assert row[:3] == (*key, len(balances))
        assert_quantiles(balances, row[3:], (0.5, 0.9, 0.99), tolerance=0.005)


def test_contact_delay_quantiles(spark, folder):
    _, groups = run_duckdb_query(
        folder,
        f"""SELECT date_trunc('week', received_at)::DATE, list(wait_micros // 1000000)
        FROM ({definition("lead_waits")}) WHERE wait_micros IS NOT NULL GROUP BY ALL""",
    )
    actual = rows_of(leads.run_approx_contact_delay_quantiles(spark, folder))
    for row, (week, delays) in zip(actual, groups, strict=True):
        assert row[:2] == (week, len(delays))
        assert_quantiles(delays, row[2:], (0.5, 0.9), tolerance=0.01)


def test_most_called_loans(spark, folder):
    count_query = f"SELECT loan_number, count(loan_number) FROM ({definition('numbered_calls')}) GROUP BY ALL"
    exact = dict(run_duckdb_query(folder, count_query)[1])
    error_bound = sum(exact.values()) / 1000
    estimates = dict(calls.run_approx_most_called_loans(spark, folder).collect())
    assert (
        estimates.keys()
        >= {loan for loan, count in exact.items() if count >= 2 * error_bound}
        != set()
    )
    assert all(
        exact[loan] >= error_bound >= abs(count - exact[loan])
        for loan, count in estimates.items()
    )


def test_most_called_loans_when_cardinality_exceeds_sketch_capacity(spark):
    loan_number = expr(
        "CASE WHEN id % 500 = 0 THEN 'stuck' WHEN id % 1100 = 1 THEN 'busy' ELSE string(id) END"
    )
    calls_df = spark.range(550_000, numPartitions=5).select(
        concat(lit("loan="), loan_number).alias("params")
    )
    with tiny_tasks(spark):
        assert rows_of(calls.find_most_called_loans(calls_df)) == [
            ("stuck", pytest.approx(1100, abs=550))
        ]


def test_returned_loans_from_sketches_built_in_overlapping_batches(
    spark, folder, tmp_path
):
    sketches = Table(spark, str(tmp_path))
    payments_df = load(spark, folder, "payments")
    for batch_df in (payments_df.where("pay_method = 'ACH'"), payments_df):
        add_to_sketches(batch_df, sketches)
    _, returns = run_duckdb_query(
        folder,
        """SELECT effective_at::DATE, loan_id FROM payments
        WHERE status IN ('Rejected', 'None') AND loan_id IS NOT NULL AND effective_at IS NOT NULL""",
    )
    estimates = estimate_returned_loans_by_horizon(
        sketches.read(), AS_OF - timedelta(days=29), AS_OF
    ).collect()
    assert len({row[:2] for row in estimates}) == len(estimates) == 120
    for as_of, horizon, estimate in estimates:
        exact = len(
            {loan for day, loan in returns if 0 <= (as_of - day).days <= horizon}
        )
        assert abs(estimate - exact) <= 0.05 * exact


def test_forecast_counts_distinct_calls_and_does_not_leak_future_data(
    spark, awkward_folder
):
    calls_df = load(spark, awkward_folder, "calls")
    forecast_df = call_volume.call_volume_forecast(calls_df, AS_OF)
    past_only_forecast_df = call_volume.call_volume_forecast(
        calls_df.where(to_date("call_at") <= AS_OF), AS_OF
    )
    assert rows_of(forecast_df.drop("actual")) == rows_of(
        past_only_forecast_df.drop("actual")
    )
    assert_matches_sql(
        forecast_df.where("actual > 0").drop("forecast"),
        awkward_folder,
        """SELECT campaign, date_trunc('hour', call_at) AS hour_start, count(DISTINCT call_id) AS actual FROM calls
        WHERE campaign IN ('LOANS<-', 'LOANPredictive<-') AND call_at::DATE BETWEEN '2022-03-04' AND '2022-03-10'
        GROUP BY ALL""",
    )


def test_forecast_uses_calls_from_months_earlier(spark):
    records = make_records(
        "call_id call_at campaign",
        (1, "2021-11-01 03:30", "LOANS<-"),
        (2, "2022-02-28 09:00", "LOANS<-"),
    )
    forecast_df = call_volume.call_volume_forecast(
        make_df(spark, "calls", records), AS_OF
    ).where("forecast > 0")
    assert sorted(f"{row.hour_start:%a %H}" for row in forecast_df.collect()) == [
        "Mon 03",
        "Mon 09",
    ]


@pytest.mark.parametrize("tables", ["sample_folder", "large_folder"])
def test_forecast_outperforms_trailing_mean_baseline(spark, request, tables):
    folder = request.getfixturevalue(tables)
    hourly = to_pandas(call_volume.run_call_volume_forecast(spark, folder))
    _, means = run_duckdb_query(
        folder,
        """SELECT campaign, count(DISTINCT call_id) / (28 * 24) FROM calls
        WHERE call_at::DATE BETWEEN '2022-02-04' AND '2022-03-03' GROUP BY ALL""",
    )
    errors = hourly.actual - hourly.forecast
    assert (errors**2).sum() < (
        (hourly.actual - hourly.campaign.map(dict(means))) ** 2
    ).sum()
    assert (
        hourly.actual.sum() < 2500 or errors.abs().sum() <= 0.45 * hourly.actual.sum()
    )


@pytest.mark.parametrize("tables", ["sample_folder", "large_folder"])
def test_segments_explain_most_variance(spark, request, tables):
    agents = to_pandas(
        agent_segments.run_agent_segments(spark, request.getfixturevalue(tables))
    )
    features = agents[["productivity", "mean_talk_seconds"]]
    scaled = (features - features.mean()) / features.std()
    residuals = scaled - scaled.groupby(agents.segment).transform("mean")
    assert set(agents.segment) == {0, 1, 2, 3}
    assert (residuals**2).sum().sum() <= 0.25 * (scaled**2).sum().sum()
    assert agents.groupby("segment").productivity.mean().is_monotonic_increasing


@pytest.mark.parametrize(
    ("shares", "segments"), [([50, 50, 50], [0, 0, 0]), ([70, 20, 70], [1, 0, 1])]
)
def test_fewer_distinct_feature_vectors_than_segments(spark, shares, segments):
    rows = [
        (agent, productivity, 60)
        for agent, productivity in zip("abc", shares, strict=True)
    ]
    features_df = make_df(
        spark, "agent string, productivity double, mean_talk_seconds double", rows
    )
    assert [
        row[-1] for row in rows_of(agent_segments.segment_agents(features_df))
    ] == segments


def test_segments_include_agents_with_both_features(spark, awkward_folder):
    assert_matches_sql(
        agent_segments.run_agent_segments(spark, awkward_folder).drop("segment"),
        awkward_folder,
        f"""SELECT agent, 100 * coalesce(sum(occupation), 0) / sum(logged) AS productivity, mean_talk_seconds
        FROM ({definition("agent_counters")})
        JOIN (SELECT peer_account AS agent, avg(talk_seconds) AS mean_talk_seconds FROM calls
              WHERE talk_seconds > 0 GROUP BY ALL) USING (agent)
        WHERE logged > 0 GROUP BY ALL""",
    )


def test_charge_off_probability_matches_transition_matrix_power(spark, folder):
    _, transitions = run_duckdb_query(
        folder,
        """SELECT status, lead(status) OVER (PARTITION BY loan_id ORDER BY effective_at, entry_id)
        FROM (SELECT DISTINCT * FROM loan_history)
        WHERE loan_id IS NOT NULL AND effective_at IS NOT NULL AND status IS NOT NULL""",
    )
    statuses = sorted({status for status, _ in transitions})
    counts = np.zeros((len(statuses), len(statuses)))
    for status, next_status in transitions:
        if next_status not in (None, status):
            counts[statuses.index(status), statuses.index(next_status)] += 1
    out_counts = counts.sum(axis=1)
    is_absorbing = np.isin(
        statuses, ["Charged Off", "Paid Off", "Returned Item Paid Off"]
    ) | (out_counts == 0)
    transition_matrix = np.where(
        is_absorbing[:, None],
        np.eye(len(statuses)),
        counts / np.maximum(out_counts, 1)[:, None],
    )
    expected = np.linalg.matrix_power(transition_matrix, 4096)[
        :, statuses.index("Charged Off")
    ]

    actual = sorted(charge_off.run_charge_off_probability(spark, folder).collect())
    assert [row[:2] for row in actual] == list(zip(statuses, out_counts, strict=True))
    assert [row.probability for row in actual] == pytest.approx(expected, abs=1e-9)


def get_charge_off_probabilities(spark, paths):
    entries = [
        (entry_id, loan_id, "2022-01-01", status)
        for loan_id, path in enumerate(paths)
        for entry_id, status in enumerate(path)
    ]
    loan_history_df = make_df(
        spark,
        "loan_history",
        make_records("entry_id loan_id effective_at status", *entries),
    )
    return {
        row.status: row[1:]
        for row in charge_off.charge_off_probability(loan_history_df).collect()
    }


@pytest.fixture
def squarings(monkeypatch):
    tile_counts, original = [], charge_off._squared
    monkeypatch.setattr(
        charge_off,
        "_squared",
        lambda steps, tiles: tile_counts.append(tiles) or original(steps, tiles),
    )
    return tile_counts


def test_repeated_status_cycle_converges_in_few_iterations(spark, squarings):
    actual = get_charge_off_probabilities(spark, [["a", "b"] * 200 + ["Charged Off"]])
    assert [actual[status][1] for status in "ab"] == pytest.approx([1, 1], abs=1e-9)
    assert len(squarings) < 20


def test_large_transition_matrix_is_split_into_tiles(spark, squarings):
    paths = [
        [f"typo {n}", f"note {n}", "late", "Charged Off" if n % 4 else "Paid Off"]
        for n in range(600)
    ]
    actual = get_charge_off_probabilities(spark, paths)
    assert [actual[path[0]][1] for path in paths] == pytest.approx([0.75] * 600)
    assert squarings == [2, 2, 2]


@pytest.mark.parametrize("paths", [[], [["new", "Paid Off"]]])
def test_charge_off_probability_is_zero_without_historical_charge_offs(spark, paths):
    assert [
        probability
        for _, probability in get_charge_off_probabilities(spark, paths).values()
    ] == [0, 0] * len(paths)


def test_charge_off_probability_with_closed_cycle(spark):
    paths = [
        ["new", "late", "Charged Off", "late", "Paid Off"],
        ["new", "new", "x", "y", "x"],
        ["alone"],
    ]
    assert get_charge_off_probabilities(spark, paths) == {
        "new": (2, 0.25),
        "late": (2, 0.5),
        "Charged Off": (1, 1),
        "Paid Off": (0, 0),
        "x": (1, 0),
        "y": (1, 0),
        "alone": (0, 0),
    }


@pytest.mark.parametrize(
    ("tables", "least_area"),
    [("awkward_folder", 0), ("sample_folder", 0.58), ("large_folder", 0.64)],
)
def test_first_default_model_meets_holdout_auc_and_can_be_reloaded(
    spark, request, tmp_path, tables, least_area
):
    folder = request.getfixturevalue(tables)
    model_path = str(tmp_path / "model")
    result_df = first_default.run_first_payment_default_model(
        spark, folder, output=model_path
    )
    assert_matches_sql(
        result_df.drop("probability"),
        folder,
        f"""SELECT loan_id, defaulted FROM ({definition("first_debits")}) SEMI JOIN loans USING (loan_id)
        WHERE first_debit_at BETWEEN '2021-12-03' AND '2022-03-03 23:59:59'""",
    )
    scored = to_pandas(result_df)
    assert scored.probability.between(0, 1).all()
    assert compute_roc_auc(scored, "defaulted") >= least_area
    rescored_df = first_default.score_applications(
        load(spark, folder, "loans"), load(spark, folder, "borrowers"), model_path
    )
    assert scored.loan_id.map(dict(rescored_df.collect())).equals(scored.probability)


@pytest.mark.parametrize("tables", ["sample_folder", "large_folder"])
def test_return_model_meets_holdout_auc_and_is_calibrated(spark, request, tables):
    scored = to_pandas(
        payment_returns.run_payment_return_model(spark, request.getfixturevalue(tables))
    )
    assert compute_roc_auc(scored, "returned") >= 0.68
    assert abs(scored.probability.mean() - scored.returned.mean()) <= 0.05


def test_return_model_scores_all_settled_debits_in_holdout_period(
    spark, awkward_folder
):
    scored_df = payment_returns.run_payment_return_model(spark, awkward_folder)
    assert_matches_sql(
        scored_df.where("probability BETWEEN 0 AND 1").drop("probability"),
        awkward_folder,
        f"""SELECT payment_id, failed AS returned FROM ({definition("debits")})
        WHERE status IN ('Checked', 'Rejected', 'None') AND effective_at::DATE BETWEEN '2022-02-01' AND '2022-03-03'""",
    )


@pytest.mark.parametrize(
    ("tables", "least_area"), [("awkward_folder", 0), ("sample_folder", 0.68)]
)
def test_scheduled_debit_risk_scores_all_future_debits(
    spark, request, tables, least_area
):
    folder = request.getfixturevalue(tables)
    scored = to_pandas(payment_returns.run_scheduled_debit_risk(spark, folder))
    future_debits_query = f"SELECT payment_id, status FROM ({definition('debits')}) WHERE effective_at >= '2022-03-04'"
    statuses = dict(run_duckdb_query(folder, future_debits_query)[1])
    assert sorted(scored.payment_id) == sorted(statuses)
    assert scored.probability.between(0, 1).all()
    outcomes = (
        scored.payment_id.map(statuses)
        .map({"Checked": False, "Rejected": True, "None": True})
        .dropna()
    )
    assert (
        compute_roc_auc(
            scored.loc[outcomes.index].assign(returned=outcomes.astype(bool)),
            "returned",
        )
        >= least_area
    )


def test_scheduled_debit_risk_uses_latest_saved_model(
    spark, awkward_folder, tmp_path, monkeypatch
):
    scores, output = [], str(tmp_path)
    for as_of in (AS_OF - timedelta(days=60), AS_OF):
        payment_returns.run_payment_return_model(spark, awkward_folder, as_of, output)
        with monkeypatch.context() as patched:
            patched.delattr(risk, "train")
            scores.append(
                rows_of(
                    payment_returns.run_scheduled_debit_risk(
                        spark, awkward_folder, output=output
                    )
                )
            )
    old_scores, new_scores = scores
    assert [row[:-1] for row in old_scores] == [
        row[:-1] for row in new_scores
    ] and old_scores != new_scores


def test_debit_features_do_not_leak_current_or_future_outcomes(spark, awkward_folder):
    payments_df = load(spark, awkward_folder, "payments")
    cutoff = lit("2022-02-24").cast("timestamp_ntz")
    perturbed_df = payments_df.withColumn(
        "status", when(col("effective_at") >= cutoff, "None").otherwise(col("status"))
    )
    original_features, perturbed_features = (
        rows_of(
            payment_returns.build_debit_features(df)
            .where(col("effective_at") <= cutoff)
            .drop("returned")
        )
        for df in (payments_df, perturbed_df)
    )
    assert original_features == perturbed_features
