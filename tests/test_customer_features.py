"""Test customer features against hand-computed values."""

from dataclasses import replace

import pytest
from patronage.operators import mix
from patronage.operators.features import (
    MODEL_FEATURES,
    FeatureSpec,
    build_customer_features,
    compute_lifetime_values,
    get_top_customers,
)
from tests.samples import make_df, numbered, make_purchase


def _make_purchase_row(
    customer_id, timestamp, category, price, amount, payment, age, returned
):
    numeric_fields = {
        "product_price": price,
        "total_amount": amount,
        "customer_age": age,
        "returned": returned,
    }
    return make_purchase(
        customer_id,
        timestamp,
        product_category=category,
        payment_method=payment,
        **numeric_fields
    )


@pytest.fixture(scope="module")
def log(spark):
    rows = [
        _make_purchase_row(1, "2023-01-31 23:00:00", "a", 10, 100, "card", 18, 0),
        _make_purchase_row(1, "2023-02-03 01:00:00", "a", 20, 200, "cash", 18, 1),
        _make_purchase_row(1, "2023-02-06 02:00:00", "b", 60, 300, "card", 18, 0),
        _make_purchase_row(2, "2023-03-04 12:00:00", "b", 40, 400, "wallet", 30, 1),
        _make_purchase_row(2, "2023-09-10 09:00:00", "a", 50, 900, "card", 30, None),
        _make_purchase_row(3, "2022-12-25 10:00:00", "a", 15, 50, "cash", 70, 0),
        _make_purchase_row(3, "2023-04-04 09:00:00", "c", 30, 150, "cash", 70, 1),
        _make_purchase_row(4, "2023-05-01 08:00:00", "c", 25, 500, "card", 45, None),
        _make_purchase_row(5, "2023-01-07 06:00:00", "c", 80, 250, "wallet", 31, 1),
        _make_purchase_row(5, "2023-03-08 06:00:00", "b", 20, 350, "card", 31, 1),
    ]
    return make_df(spark, "purchases", numbered(rows))


@pytest.fixture(scope="module")
def features(log):
    return (
        build_customer_features(log, replace(MODEL_FEATURES, categories=None))
        .toArrow()
        .sort_by("customer_id")
        .to_pydict()
    )


@pytest.mark.parametrize(
    ("column", "wanted"),
    [
        pytest.param(
            "customer_id",
            [1, 2, 3, 5],
            id="a customer without any return flag disappears",
        ),
        pytest.param(
            "mean_spend", [200, 400, 100, 300], id="unflagged purchases add no spend"
        ),
        pytest.param("median_price", [20, 40, 22.5, 50], id="the median interpolates"),
        pytest.param(
            "weekend_share", [0, 1, 0.5, 0.5], id="Saturday and Sunday are the weekend"
        ),
        pytest.param(
            "mean_gap_days",
            [2, 0, 99, 60],
            id="gaps are floored one by one and 2.5 becomes 2",
        ),
        pytest.param(
            "life_months",
            [1, 0, 4, 2],
            id="six days across a month's end are one month",
        ),
        pytest.param(
            "recency_days",
            [57, 30, 0, 27],
            id="recency counts from the last flagged purchase",
        ),
        pytest.param(
            "age_18_30", [0, 1, 0, 0], id="18 is in no class and 30 in the lower one"
        ),
        pytest.param("age_30_70", [0, 0, 1, 1], id="70 is in the last class"),
        pytest.param(
            "category_a", [2 / 3, 0, 0.5, 0], id="shares count purchases and not spend"
        ),
        pytest.param(
            "payment_card",
            [2 / 3, 0, 0, 0.5],
            id="an unused payment method has share 0",
        ),
        pytest.param(
            "cltv",
            [1 / 12, 0, 0, 26 / 291],
            id="the lowest value of any component zeroes the score",
        ),
    ],
)
def test_feature(features, column, wanted):
    assert features[column] == pytest.approx(wanted)


def test_one_time_buyer_frequency_depends_on_default_gap(log):
    frequencies = [
        compute_lifetime_values(log, gap).filter("customer_id = 2").first()["frequency"]
        for gap in (0.0, None)
    ]
    assert frequencies == [99, 0.1]


def test_top_customers_breaks_ties_by_lowest_id(log):
    assert get_top_customers(compute_lifetime_values(log), 3).select(
        "place", "customer_id"
    ).collect() == [(1, 5), (2, 1), (3, 2)]


def test_levels_differing_by_case_or_whitespace_get_separate_columns(spark):
    levels = ["toys", "Toys", "toys ", "", "a.b`c'"]
    purchases = make_df(
        spark,
        "purchases",
        numbered(
            [make_purchase(1, "2021-01-01", product_category=level) for level in levels]
        ),
    )
    row = build_customer_features(purchases, FeatureSpec()).first().asDict()
    assert [share for name, share in row.items() if name.startswith("category_")] == [
        0.2
    ] * 5
    assert "category_toys" in row


def test_rejects_too_many_pivot_levels(log, monkeypatch):
    monkeypatch.setattr(mix, "MAX_WIDE_LEVELS", 2)
    with pytest.raises(ValueError, match="product_category has over 2 levels"):
        build_customer_features(log, FeatureSpec())


def test_error_lists_missing_columns(log):
    with pytest.raises(ValueError, match="lacks required columns: quantity, gender"):
        build_customer_features(log.drop("gender", "quantity"))
