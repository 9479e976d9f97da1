"""Alerts for shipments without early events are raised, withdrawn and kept over restarts."""

from freightlens import schemas
from freightlens.streaming import silence
from tests.frames import d, frame


def test_alerts_follow_events_in_any_order(spark, scratch):
    shipments, feed, table, checkpoint = (f"{scratch}/{name}" for name in ("shipments", "feed", "alerts", "checkpoint"))
    stored = frame(spark, schemas.SHIPMENTS, [{"shipment_id": i, "origin_warehouse_id": 7, "carrier": "C", "shipment_date": d("2024-03-01")} for i in range(1, 6)])

    def arrive(ids, events):
        stored.filter(stored.shipment_id.isin(ids)).write.mode("append").parquet(shipments)
        rows = [{"event_id": 100 * i + n, "shipment_id": i, "eventType": "departed", "event_timestamp": t} for n, (i, t) in enumerate(events)]
        frame(spark, schemas.DELIVERY_EVENTS, rows).write.mode("append").parquet(feed)
        silence.stream_silence_alerts(spark, shipments, feed, table, checkpoint).awaitTermination()
        return sorted(r.shipment_id for r in silence.silent_shipments(spark, stored, table).collect())

    # One second before the three days end nothing is raised yet; shipment 5 isn't known yet.
    assert arrive([1, 2, 3, 4], [(1, "2024-03-03 08:00:00"), (99, "2024-03-03 23:59:59"), (5, "2024-03-02 00:00:00")]) == []
    # An event at the very end comes too late for shipment 2.
    assert arrive([], [(2, "2024-03-04 00:00:00")]) == [2, 3, 4]
    # Late events withdraw alerts; one without a time may have been early.
    assert arrive([5], [(3, "2024-03-01 10:00:00"), (4, "soon"), (2, "2024-03-09 00:00:00"), (2, "2024-03-09 00:00:00")]) == [2]
    assert arrive([], []) == [2]
    # The alert that stands was raised once, by the second batch.
    assert [(r.shipment_id, r.raised_in) for r in silence.alerts(spark, table).collect()] == [(2, 1)]
