"""Tests for prior card features: results and query plans for skewed and non-skewed cards."""

from itertools import pairwise
from math import inf, isfinite, nan

import pytest

from riskloom.functions.clock import WEEK
from riskloom.operators import card_features
from riskloom.operators.card_features import with_prior_card_features
from riskloom.operators.lookup import Lookup
from riskloom.schema import AMOUNT, CARD, ID, TIME
from riskloom.sources.tables import create_literal_df
from tests.support import assert_same_rows

INPUT_SCHEMA = f"{CARD} bigint, {TIME} bigint, {ID} bigint, {AMOUNT} double"
FEATURE_SCHEMA = (
    "prior_count bigint, prior_mean_amt double, week_count bigint, week_mean_amt double"
)

# Synthetic rows: (card, timestamp in seconds, id, amount).
EDGE_CASE_PAYMENTS = [
    *(
        (1, ts, 1, 2.0**i)
        for i, ts in enumerate(
            [-WEEK - 1, -WEEK, -1, 0, 0, 1, WEEK - 1, WEEK, WEEK + 1]
        )
    ),
    *(
        (1, 2 * WEEK + i // 2, 2, amount)
        for i, amount in enumerate([nan, 3.0, inf, -inf, None, -0.0, -7.0])
    ),
    *[(1, 9 * WEEK, 3, 5.0)] * 2,
    (1, 9 * WEEK + 1, None, 6.0),
    (1, None, 4, 1_000.0),
    (2, -(2**63), 5, 1.0),
    (2, -(2**63) + 1, 6, 2.0),
    (2, 2**63 - 1, 7, 4.0),
    (3, 0, 8, nan),
    (3, 1, 9, 1.0),
    (4, None, 10, 1.0),
    (None, 0, 11, 1.0),
    (None, 1, 12, 1.0),
    (None, None, None, None),
]


@pytest.fixture(params=[100, 2, 0], ids=["all quiet", "some busy", "all busy"])
def any_plan(request, monkeypatch):
    monkeypatch.setattr(card_features, "BUSY_SHARE", request.param)


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def _brute_force_features(payments, card, cutoff):
    if card is None or cutoff is None:
        return [None] * 4
    history = [
        (ts, amount)
        for card_id, ts, _, amount in payments
        if card_id == card and ts is not None and ts < cutoff
    ]
    features = []
    for window_start in (-inf, cutoff - WEEK):
        amounts = [
            amount
            for ts, amount in history
            if ts >= window_start and amount is not None and isfinite(amount)
        ]
        features += [len(amounts), sum(amounts) / len(amounts) if amounts else None]
    return features


def _get_plan_lines(df):
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def _make_payments_df(spark, num_rows, card_expr, time_expr):
    return spark.range(num_rows).selectExpr(
        f"{card_expr} AS {CARD}",
        f"{time_expr} AS {TIME}",
        f"id AS {ID}",
        f"1D AS {AMOUNT}",
    )


@pytest.mark.parametrize("payments", [EDGE_CASE_PAYMENTS, []], ids=["odd", "empty"])
def test_features_match_brute_force_reference(spark, any_plan, payments):
    expected = [(*row, *_brute_force_features(payments, *row[:2])) for row in payments]
    result_df = with_prior_card_features(
        create_literal_df(spark, payments, INPUT_SCHEMA)
    )
    assert_same_rows(
        result_df,
        create_literal_df(spark, expected, f"{INPUT_SCHEMA}, {FEATURE_SCHEMA}"),
    )


def test_large_reversed_or_out_of_window_amounts_cause_no_precision_loss(
    spark, any_plan
):
    amounts = {
        1: [(0, 0.03), (1, 1e18), (1, -1e18)],
        2: [(-1, 0.03), (1, 1e18), (2, -1e18)],
        3: [(-1, 1e18), (0, 0.01)],
    }
    payments = [
        (card, ts, 0, amount)
        for card, history in amounts.items()
        for ts, amount in [*history, (WEEK, 1.0)]
    ]
    latest_df = with_prior_card_features(
        create_literal_df(spark, payments, INPUT_SCHEMA)
    ).filter(f"{TIME} = {WEEK}")
    same_second, same_week, expired = sorted(latest_df.collect())
    means = (
        same_second.prior_mean_amt,
        same_second.week_mean_amt,
        same_week.prior_mean_amt,
        expired.week_mean_amt,
    )
    assert means == pytest.approx([0.01] * 4)


def test_non_skewed_cards_share_one_window_shuffle_and_skip_lookup(
    session, monkeypatch
):
    original_attach = Lookup.attach
    lookup_cards = set()

    def spy_attach(lookup, *args):
        lookup_cards.update(
            row[CARD] for row in lookup.table.select(CARD).distinct().collect()
        )
        return original_attach(lookup, *args)

    monkeypatch.setattr(Lookup, "attach", spy_attach)
    plan = _get_plan_lines(
        with_prior_card_features(
            _make_payments_df(session, 2_000, "IF(id < 1000, id % 50, -1)", "id * 1000")
        )
    )
    assert lookup_cards == {-1}
    shuffle_inputs = [
        child
        for node, child in pairwise(plan)
        if "Exchange hashpartitioning" in node and "_salt" not in node
    ]
    assert (
        len(shuffle_inputs) == 3
        and sum("partial_sum" in node for node in shuffle_inputs) == 2
    )
    assert sum("Sort [" in node and "_salt" not in node for node in plan) == 2


def test_only_hash_buckets_are_broadcast(session):
    plan = _get_plan_lines(
        with_prior_card_features(
            _make_payments_df(session, 200, "IF(id < 100, id, -1)", "id")
        )
    )
    joins = [node for node in plan if "BroadcastHashJoin" in node]
    assert joins and all("_bucket" in node for node in joins)
