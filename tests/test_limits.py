"""Values at and beyond the usual limits are kept, or cost only their own line or record."""

import datetime as dt

import pytest

from folioflow.functions.rates import solve_rate
from folioflow.sources import price_history as PH


@pytest.mark.parametrize("rate, high", [(0.997, 1.0), (9.98, 10.0), (-0.985, 1.0)])
def test_rates_next_to_the_limits(rate, high):
    assert solve_rate([0, 1], [-1.0, 1.0 + rate], -0.99, high) == pytest.approx(rate, abs=1e-6)


def test_price_bodies_with_odd_parts(spark):
    day = '{"date":"2024-01-02","close":1.5,"volume":%s}'
    bodies = ['{"data":[%s]} tail' % (day % 1), '{"data":[%s, 7]}' % (day % 2), '{"data":[%s]}' % (day % "1e20"), None]
    history = spark.createDataFrame([(i, f"T{i}", dt.datetime(2024, 1, 3), b) for i, b in enumerate(bodies)],
                                    "fetch_id long, ticker string, fetched_at timestamp, body string")
    assert [r["fetch_id"] for r in PH.quarantined_fetches(history).collect()] == [0, 3]
    assert {r["ticker"]: r["volume"] for r in PH.load_price_history(history).collect()} == {"T1": 2, "T2": None}
