"""Monthly reports brought up to date from changes equal those computed afresh."""

from pyspark.sql import functions as F

from freightlens import schemas
from freightlens.operators.costs import monthly_cost
from freightlens.operators.delivery import on_time_delivery
from freightlens.plans import upkeep
from tests.frames import d, frame, money


def shipment(key, day, cost=None, actual=None):
    return {"shipment_id": key, "shipment_date": d(day), "shipment_cost": cost and money(cost), "shipment_status": "delivered", "estimated_delivery": d("2024-03-05"), "actual_delivery": actual}


def fresh(spark, rows):
    table = frame(spark, schemas.SHIPMENTS, rows)
    return sorted(map(tuple, monthly_cost(table).join(on_time_delivery(table), "month", "full").collect()))


def test_changes_are_applied_once_in_each_batch(spark, scratch):
    first = [shipment(1, "2024-01-05", "10.00", "2024-01-09"), shipment(2, "2024-01-20", "30.50"), shipment(3, "2024-02-01", None, "2024-03-09")]
    upkeep.start_monthly_reports(frame(spark, schemas.SHIPMENTS, first), scratch)

    def changes(pairs):
        old, new = (frame(spark, schemas.SHIPMENTS, [{**(p[i] or {"carrier": "none"}), "shipment_id": k} for k, p in enumerate(pairs)]) for i in (0, 1))
        sides = [t.select("shipment_id", F.when(F.col("carrier").isNull(), F.struct(*t.columns)).alias(name)) for t, name in ((old, "old"), (new, "new"))]
        return sides[0].join(sides[1], "shipment_id")

    moved, added = shipment(2, "2024-03-01", "30.50", "2024-03-02"), shipment(4, "2024-02-11", "7.00")
    batch = changes([(first[1], moved), (None, added), (first[0], None)])
    for _ in range(2):
        got = upkeep.refresh_monthly_reports(spark, batch, scratch, batch=1)
        assert sorted(map(tuple, got.collect())) == fresh(spark, [moved, added, first[2]])
    # January has lost its last shipment.
    assert {r.month for r in got.collect()} == {d("2024-02-01"), d("2024-03-01")}
    got = upkeep.refresh_monthly_reports(spark, changes([(added, None)]), scratch, batch=2)
    assert sorted(map(tuple, got.collect())) == fresh(spark, [moved, first[2]])
