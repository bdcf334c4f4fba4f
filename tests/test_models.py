"""Test model accuracy on held-out data and check for data leakage."""

from collections import defaultdict
from math import isfinite, log
from random import Random
from statistics import fmean, geometric_mean

import numpy as np
import pytest
from pyspark.sql.functions import col

from chaintally.models import queries
from chaintally.models.anomalies import (
    MIN_VARIANCE,
    PRIOR_TXNS,
    UNITS,
    compute_anomaly_scores,
)
from chaintally.models.call_gas import GasModel, backtest
from chaintally.models.price_forecast import forecast_prices
from chaintally.models.scam_classifier import score_recipients
from chaintally.models.usage_segments import usage_segments
from chaintally.sources.ledger import Ledger
from tests.comparison import assert_rows, collect_rows
from tests.ledgers import (
    DAY,
    SEPTEMBER_2015,
    at,
    deduplicate_by_hash,
    make_df,
    read_table,
    make_txn,
)


@pytest.fixture
def sample(data_dir) -> str:
    return str(data_dir / "sf0.1")


def mean_abs_log_error(pairs):
    return fmean(abs(log(predicted / actual)) for predicted, actual in pairs)


def make_contracts_df(spark, *addresses):
    return make_df(spark, "ledger_contracts", [(address,) for address in addresses])


def test_classifier_ranks_held_out_scams_above_other_addresses(spark, sample):
    held_out = (
        queries.scam_address_classifier(spark, sample).where("held_out").toPandas()
    )
    listed, unlisted = (
        held_out.score[held_out.listed == flag].to_numpy() for flag in (True, False)
    )
    assert min(len(listed), len(unlisted)) >= 50
    assert (listed[:, None] > unlisted).mean() > 0.9


def test_held_out_labels_do_not_affect_scores(spark, odd, odd_folder):
    ledger = Ledger(spark, odd_folder)
    scores = score_recipients(ledger.txns, ledger.scams).collect()
    masked_label_scores = score_recipients(
        ledger.txns, ledger.scams.where("address NOT RLIKE '[0-3]$'")
    ).collect()

    listed = {row["address"] for row in odd["scam_listings"]}
    recipients = {row["to_address"] for row in odd["ledger_txns"]} - {None, ""}
    assert sorted(row[:3] for row in scores) == sorted(
        (a, a in listed, a[-1] in "0123") for a in recipients
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert {row.address: row.score for row in masked_label_scores} == pytest.approx(
        {row.address: row.score for row in scores}
    )


def test_classifier_handles_no_positive_labels(spark):
    scores = score_recipients(
        make_df(spark, "ledger_txns", [make_txn("a", "b")]),
        make_df(spark, "scam_listings", []),
    )
    assert collect_rows(scores) == [("b", False, False, 0.0)]


@pytest.mark.parametrize("victims", [1, 9], ids=["alike", "fully separated"])
def test_classifier_trains_on_two_examples(spark, victims):
    txns = [
        make_txn("a", "honest"),
        *(make_txn(f"victim {i}", "scam") for i in range(victims)),
    ]
    scores = score_recipients(
        make_df(spark, "ledger_txns", txns),
        make_df(spark, "scam_listings", [("scam", "1")]),
    )
    score_by_address = {row.address: row.score for row in scores.collect()}
    assert score_by_address == pytest.approx(
        {"honest": 0.5, "scam": 0.5} if victims == 1 else {"honest": 0, "scam": 1},
        abs=0.05,
    )


def test_gas_model_beats_mean_baseline_on_held_out_calls(spark, sample):
    contracts = {row["address"] for row in read_table(sample, "ledger_contracts")}
    calls = [
        row
        for row in deduplicate_by_hash(read_table(sample, "ledger_txns"))
        if row["to_address"] in contracts
        and row["gas"]
        and row["block_timestamp"] is not None
    ]
    cutoff = max(row["block_timestamp"] for row in calls) - 90 * DAY
    baseline = geometric_mean(
        row["gas"] for row in calls if row["block_timestamp"] <= cutoff
    )

    result = queries.call_gas_model(spark, sample).collect()

    assert sorted(row.hash for row in result) == sorted(
        row["hash"] for row in calls if row["block_timestamp"] > cutoff
    )
    assert mean_abs_log_error(
        (row.predicted_gas, row.gas) for row in result
    ) < 0.4 * mean_abs_log_error((baseline, row.gas) for row in result)


def test_saved_gas_model_predicts_unseen_calls_and_ignores_held_out_gas(
    spark, tmp_path
):
    training = [
        make_txn("a", to, gas=gas, input="0x11111111")
        for to, gas in [("cheap", 30_000), ("dear", 300_000)] * 20
    ]
    held_out = [
        make_txn("a", to, time=SEPTEMBER_2015 + 90 * DAY, input=None)
        for to in ("cheap", "dear", "unseen")
    ]
    contracts_df = make_contracts_df(spark, "cheap", "dear", "unseen")

    def run_backtest(txns):
        result = backtest(
            make_df(spark, "ledger_txns", txns), contracts_df, str(tmp_path)
        )
        return {row.to_address: row.predicted_gas for row in result.collect()}

    assert run_backtest(held_out) == {}
    predicted = run_backtest(training + held_out)
    assert predicted == pytest.approx(
        {"cheap": 30_000, "dear": 300_000, "unseen": 94_868}, rel=0.1
    )
    assert run_backtest(
        training + [{**row, "gas": 5} for row in held_out]
    ) == pytest.approx(predicted)
    new_calls_df = make_df(
        spark, "to_address string, selector string", [("dear", "0x11111111")]
    )
    assert GasModel.load(spark, str(tmp_path)).predict(
        new_calls_df
    ).first().predicted_gas == pytest.approx(300_000, rel=0.01)


def test_forecast_beats_previous_day_baseline(spark, sample):
    days = queries.gas_price_forecast(spark, sample).collect()
    baseline_error = mean_abs_log_error(
        (day.previous_price, day.actual_price) for day in days
    )
    assert len(days) == 90
    assert (
        mean_abs_log_error((day.forecast_price, day.actual_price) for day in days)
        < 0.9 * baseline_error
    )


def test_forecast_depends_only_on_earlier_days(spark, odd):
    prices = defaultdict(list)
    for row in deduplicate_by_hash(odd["ledger_txns"]):
        if row["gas_price"] and row["block_timestamp"] is not None:
            prices[at(row["block_timestamp"]).date()].append(row["gas_price"])
    actual = [(day, geometric_mean(prices[day])) for day in sorted(prices)]
    forecasts_df = forecast_prices(make_df(spark, "ledger_txns", odd["ledger_txns"]))
    assert_rows(
        forecasts_df.drop("forecast_price"),
        [
            (*current, previous_price)
            for (_, previous_price), current in zip(actual, actual[1:])
        ],
    )
    assert all(
        0 < row.forecast_price and isfinite(row.forecast_price)
        for row in forecasts_df.collect()
    )

    cutoff = SEPTEMBER_2015 + 61 * DAY
    earlier_txns = [
        row for row in odd["ledger_txns"] if (row["block_timestamp"] or 0) < cutoff
    ]
    perturbed_df = forecast_prices(
        make_df(
            spark,
            "ledger_txns",
            [*earlier_txns, make_txn("a", "b", time=cutoff, gas_price=777)],
        )
    )
    original_df = forecasts_df.where(col("day") <= at(cutoff).date())
    assert_rows(
        perturbed_df.select("day", "forecast_price"),
        collect_rows(original_df.select("day", "forecast_price")),
    )


def test_usage_clusters_are_compact_and_stable(spark, sample):
    usage = queries.contract_usage_segments(spark, sample).toPandas()
    value_in_coins = usage.total_value.astype(float) / 1e18
    features = np.log1p(
        np.c_[usage.call_count, usage.sender_count, usage.avg_gas, value_in_coins]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[usage.segment == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == usage.segment).mean() >= 0.95
    assert (
        squared_distances[usage.index, usage.segment].sum() <= 0.4 * (features**2).sum()
    )


def test_usage_metrics_are_exact(wide_spark, odd, odd_folder):
    valid_txns = [
        row
        for row in deduplicate_by_hash(odd["ledger_txns"])
        if None not in (row["value"], row["gas"])
    ]
    expected = [
        (
            address,
            len(calls),
            len({call["from_address"] for call in calls} - {None, ""}),
            fmean(call["gas"] for call in calls),
            sum(call["value"] for call in calls),
        )
        for address in {row["address"] for row in odd["ledger_contracts"]}
        if (calls := [row for row in valid_txns if row["to_address"] == address])
    ]
    assert_rows(
        queries.contract_usage_segments(wide_spark, odd_folder).drop("segment"),
        expected,
    )


@pytest.mark.parametrize("addresses", [["x"], ["x", "y"], ["x", "y", "z"]])
def test_fewer_contracts_than_segments(spark, addresses):
    txns = [make_txn(sender, "x", 2) for sender in ("a", "a", "", None)] + [
        make_txn("a", "x", None),
        make_txn("a", "y", 0),
    ]
    result = usage_segments(
        make_df(spark, "ledger_txns", txns * 2),
        make_contracts_df(spark, *addresses, "x"),
    )
    expected = [("x", 4, 1, 21_000.0, 8), ("y", 1, 1, 21_000.0, 0)][: len(addresses)]
    assert_rows(result.drop("segment"), expected)
    assert {row.segment for row in result.collect()} == set(range(len(expected)))


def test_anomaly_scores_match_numpy_reference(spark, odd, odd_folder):
    txns = [
        row
        for row in deduplicate_by_hash(odd["ledger_txns"])
        if None not in map(row.get, [*UNITS, "block_timestamp"])
    ]
    contracts = {row["address"] for row in odd["ledger_contracts"]}
    recipients = np.array([row["to_address"] or "" for row in txns])
    cohorts = np.array(
        [
            f"{at(row['block_timestamp']):%Y-%m} {to in contracts}"
            for row, to in zip(txns, recipients)
        ]
    )
    features = np.log1p(
        [[row[name] / unit for name, unit in UNITS.items()] for row in txns]
    )
    residuals = features - [
        features[cohorts == cohort].mean(axis=0) for cohort in cohorts
    ]

    expected = []
    for index, row in enumerate(txns):
        peer_residuals = residuals[
            (recipients == recipients[index]) & (np.arange(len(txns)) != index)
        ]
        weight = len(peer_residuals) + PRIOR_TXNS
        mean = peer_residuals.sum(axis=0) / weight
        prior = PRIOR_TXNS * np.diag(
            features[cohorts == cohorts[index]].var(axis=0) + MIN_VARIANCE
        )
        covariance = (
            (peer_residuals.T @ peer_residuals + prior) / weight
            - np.outer(mean, mean)
            + MIN_VARIANCE * np.eye(3)
        )
        deviation = residuals[index] - mean
        expected.append(
            (
                row["hash"],
                float(np.sqrt(deviation @ np.linalg.solve(covariance, deviation))),
            )
        )
    assert_rows(
        queries.transaction_anomaly_scores(spark, odd_folder).select("hash", "score"),
        expected,
    )


def test_anomalies_depend_on_recipient_month_and_feature_correlation(wide_spark):
    rng = Random(0)

    def make_typical_txn(recipient, min_gas, month, magnitude=None, **overrides):
        """Build a transaction whose gas scales with its value and whose gas price grows tenfold each month."""
        magnitude = rng.uniform(0, 3) if magnitude is None else magnitude
        defaults = {
            "gas": int(min_gas * 10**magnitude),
            "gas_price": int(10 ** (10 + month) * rng.uniform(0.9, 1.1)),
        }
        return make_txn(
            "a",
            recipient,
            int(10 ** (17 + magnitude)),
            SEPTEMBER_2015 + month * 31 * DAY,
            **{**defaults, **overrides},
        )

    gas_profiles = [("shop", 100), ("game", 10**7), (None, 10**4)]
    txns = [
        make_typical_txn(recipient, gas, month)
        for recipient, gas in gas_profiles
        for month in (0, 1)
        for _ in range(1500)
    ]
    txns += [
        make_typical_txn(
            "shop", 100, 0, hash="price of another month", gas_price=10**11
        ),
        make_typical_txn(
            "shop", 10**7, 0, magnitude=2, hash="gas of another recipient"
        ),
        make_typical_txn(
            "shop",
            100,
            1,
            magnitude=0.1,
            hash="usual numbers that don't go together",
            gas=80_000,
        ),
        make_typical_txn("once", 10**4, 1, magnitude=1.5),
        make_txn("a", "shop", None),
    ]
    with_duplicates_df = make_df(wide_spark, "ledger_txns", txns + txns[-9:])
    scores = compute_anomaly_scores(
        with_duplicates_df, make_contracts_df(wide_spark, "game")
    ).collect()

    assert len(scores) == len(txns) - 1
    assert all(isfinite(row.score) for row in scores)
    flagged = {row.hash: row.most_unusual for row in scores if row.needs_review}
    assert flagged.pop("usual numbers that don't go together") in ("value", "gas")
    assert flagged == {
        "price of another month": "gas_price",
        "gas of another recipient": "gas",
    }


@pytest.mark.parametrize(
    ("fit", "table"),
    [(score_recipients, "scam_listings"), (usage_segments, "ledger_contracts")],
)
def test_fit_raises_when_not_converged(spark, odd_folder, fit, table):
    ledger = Ledger(spark, odd_folder)
    with pytest.raises(RuntimeError, match="not converged"):
        fit(ledger.txns, ledger.table(table), max_iterations=1)
