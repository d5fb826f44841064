"""Test that approximate queries stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from patronage.queries import distributions, quality
from patronage.sources.schemas import MEASURES


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _split_by_period(data_dir: str, *prefix_lengths: int) -> dict[str, pd.DataFrame]:
    purchases = pd.read_parquet(f"{data_dir}/purchases.parquet")
    months = purchases["purchase_ts"].dt.strftime("%Y-%m")
    periods = {
        period: rows
        for length in prefix_lengths
        for period, rows in purchases.groupby(months.str[:length])
    }
    return periods | ({"all": purchases} if len(purchases) else {})


def test_quartiles_are_within_rank_error(spark, data_dir):
    actual = {
        row[:3]: row
        for row in distributions.approx_purchase_quartiles(spark, data_dir).collect()
    }
    for period, rows in _split_by_period(data_dir, 7).items():
        for name in MEASURES:
            values = rows[name].dropna().to_numpy()
            for quartile in (1, 2, 3) if len(values) else ():
                row = actual.pop((period, name, quartile))
                assert row["n"] == len(values)
                assert row["estimate"] in values
                assert (values < row["estimate"]).sum() <= (quartile / 4 + 0.001) * len(
                    values
                ) + 1
                assert (values <= row["estimate"]).sum() >= (
                    quartile / 4 - 0.001
                ) * len(values) - 1
    assert not actual


def test_distinct_counts_are_within_three_percent(spark, data_dir):
    actual = {
        row[0]: row[1:]
        for row in quality.approx_distinct_customers(spark, data_dir).collect()
    }
    assert actual == {
        period: (
            len(rows),
            *[
                pytest.approx(rows[name].nunique(), rel=0.03)
                for name in ("customer_id", "purchase_ts")
            ],
        )
        for period, rows in _split_by_period(data_dir, 4, 7).items()
    }


def test_density_error_is_within_half_percent_of_peak(spark, data_dir):
    customers = pd.read_parquet(f"{data_dir}/train_customers.parquet")
    for name in ("first_ts", "last_ts"):
        customers[name] = (customers[name] - pd.Timestamp(0)).dt.total_seconds()
    curves = (
        distributions.approx_customer_densities(spark, data_dir)
        .toPandas()
        .sort_values("point")
    )

    column_names = customers.filter(
        regex="spend|price|quantity|rate|orders|share|^age$|days|months|cltv|_ts"
    ).columns
    assert set(curves["column_name"]) == {
        name for name in column_names if customers[name].nunique() > 1
    }
    for name, curve in curves.groupby("column_name"):
        values = customers[name].dropna().to_numpy(float)
        grid = np.linspace(values.min(), values.max(), 200)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        exact = (
            np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1)
            / bandwidth
            / np.sqrt(2 * np.pi)
        )
        assert set(curve["n"]) == {len(values)}
        np.testing.assert_allclose(curve["x"], grid)
        np.testing.assert_allclose(
            curve["density"], exact, rtol=0, atol=0.005 * exact.max()
        )
