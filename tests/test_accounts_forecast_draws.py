"""Merged accounts, demand forecasts and draws weighted by a table, on small hand-made rows."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from freightlens import schemas
from freightlens.operators import accounts, sampling
from freightlens.operators.forecast import demand_forecast
from freightlens.plans import derivations
from tests.frames import frame


def test_accounts_merge_by_name_email_and_type(spark):
    # Made-up people; only ids 1, 2 and 4 are the same customer.
    people = [
        (1, "Ådne Vik", "a@x.test", "retail"),
        (2, " ådne vik ", "A@X.TEST", "Retail"),
        (3, "Ådne Vik", "a@x.test", "business"),
        (4, "ÅDNE VIK", "a@x.test ", "retail"),
        (5, "No Mail", None, "retail"),
        (6, "No Mail", " ", "retail"),
        (7, "No Mail", None, "retail"),
    ]
    customers = frame(spark, schemas.CUSTOMERS, [dict(zip(("customer_id", "customer_name", "email", "customerType"), p)) for p in people])
    surviving = accounts.surviving_accounts(customers)
    assert dict(map(tuple, surviving.collect())) == {1: 1, 2: 1, 3: 3, 4: 1, 5: 5, 6: 6, 7: 7}
    orders = frame(spark, schemas.ORDERS, [
        {"order_id": 1, "customer_id": 2, "total_amount": Decimal("1.10")},
        {"order_id": 2, "customer_id": 4, "total_amount": None},
        {"order_id": 3, "customer_id": 1, "total_amount": Decimal("2.20")},
        {"order_id": 4, "customer_id": 99, "total_amount": Decimal("5.00")},
    ])
    moved = accounts.reassign_orders(orders, surviving)
    assert moved.columns == orders.columns
    assert {r.order_id: r.customer_id for r in moved.collect()} == {1: 1, 2: 1, 3: 1, 4: 99}
    totals = {r.customer_id: tuple(r)[1:] for r in accounts.merged_account_totals(surviving, moved).collect()}
    assert totals[1] == (3, 3, Decimal("3.30")) and totals[3] == (1, 0, None) and 99 not in totals


def _shipped(spark, months):
    """One shipment and one line per month from January 2021, with the given units."""
    days = [dt.date(2021 + i // 12, i % 12 + 1, 15) for i in range(len(months))]
    return (
        frame(spark, schemas.SHIPMENTS, [{"shipment_id": i, "shipment_date": d} for i, d in enumerate(days)]),
        frame(spark, schemas.SHIPMENT_ITEMS, [{"shipment_item_id": i, "shipment_id": i, "product_id": 1, "quantity": q} for i, q in enumerate(months)]),
        frame(spark, schemas.PRODUCTS, [{"product_id": 1, "productCategory": "toys"}]),
    )


def test_forecast_continues_growth_and_season_without_looking_ahead(spark):
    year = [10, 10, 10, 10, 10, 10, 10, 10, 10, 20, 30, 40]
    months = year + [2 * u for u in year] + [4 * u for u in year]
    rows = {r.month: r for r in demand_forecast(*_shipped(spark, months)).collect()}
    assert len(rows) == 24
    assert rows[dt.date(2023, 12, 1)].actual_units == 160
    assert rows[dt.date(2023, 12, 1)].forecast_units == pytest.approx(160)
    assert rows[dt.date(2024, 12, 1)].actual_units is None
    assert rows[dt.date(2024, 12, 1)].forecast_units == pytest.approx(320)
    later = {r.month: r for r in demand_forecast(*_shipped(spark, months[:24] + [7] * 12)).collect()}
    assert all(later[m].forecast_units == pytest.approx(rows[m].forecast_units) for m in rows if m.year == 2023)


def test_forecast_of_short_and_empty_histories(spark):
    rows = demand_forecast(*_shipped(spark, [5])).collect()
    assert len(rows) == 24 and all(r.forecast_units >= 0 for r in rows)
    assert demand_forecast(*_shipped(spark, [0])).count() == 0


def test_draws_from_a_table_follow_its_weights(spark):
    weights = spark.createDataFrame([("a", 1.0), ("b", 0.0), ("c", 3.0), ("d", None)], "value string, weight double")
    ids = spark.range(20000)
    drawn = sampling.draw_from_table(ids, "id", weights, "value", "weight", seed=1)
    counts = {r.drawn: r["count"] for r in drawn.groupBy("drawn").count().collect()}
    assert set(counts) == {"a", "c"} and sum(counts.values()) == 20000
    assert abs(counts["a"] - 5000) < 5 * (20000 * 0.25 * 0.75) ** 0.5
    again = sampling.draw_from_table(ids.repartition(7), "id", weights, "value", "weight", seed=1)
    assert again.exceptAll(drawn).count() == 0
    with pytest.raises(ValueError):
        sampling.draw_from_table(ids, "id", weights.filter("value = 'b'"), "value", "weight")


def test_rebuilt_orders_rise_in_date_and_scale_amounts_by_priority(spark, data_dir):
    orders = derivations.rebuild_orders(spark, os.path.join(data_dir, "sf0.001")).toPandas().sort_values("order_id")
    assert orders.notna().all().all()
    assert orders.order_date.is_monotonic_increasing
    medians = orders.assign(a=orders.total_amount.astype(float)).groupby("orderPriority").a.median()
    assert medians["standard"] < medians["express"] < medians["critical"]


def test_impossible_allocations_are_refused(spark):
    rows = spark.createDataFrame([(1, 0), (2, 0)], "id long, w long")
    with pytest.raises(ValueError):
        sampling.allocate_total(rows, "id", "w", total=1, minimum=1)
    with pytest.raises(ValueError):
        sampling.allocate_total(rows, "id", "w", total=9, minimum=1)
    assert sampling.allocate_total(rows, "id", "w", total=2, minimum=1).agg(F.sum("allocated")).first()[0] == 2
