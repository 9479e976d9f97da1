"""Reports that search for a best answer, against direct searches over small rows."""

import datetime as dt
import itertools
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from freightlens import schemas
from freightlens.operators import baskets, costs, delivery, planning, tracking
from freightlens.plans import reports
from tests.frames import d, frame, money, warehouses


def test_curve_counts_shipments_still_under_way(spark):
    rows = [  # status, shipped, delivered
        ("delivered", "2024-01-01", "2024-01-03"),
        ("delivered", "2024-01-01", "2024-01-05"),
        ("in_transit", "2024-01-07", None),  # followed for 3 days
        ("returned", "2024-01-01", "2024-01-02"),  # never delivered in 9 days
        ("delivered", "2024-01-10", "2024-01-14"),  # after the last day
        ("delivered", "2024-01-05", "2024-01-04"),
        ("delivered", "2024-01-05", "soon"),
        (None, "2024-01-09", None),
    ]
    s = frame(spark, schemas.SHIPMENTS, [{"shipment_id": i, "carrier": "A", "shipment_status": a, "shipment_date": d(b), "actual_delivery": c} for i, (a, b, c) in enumerate(rows)])
    got = [tuple(r) for r in delivery.delivery_time_curves(s).orderBy("days").collect()]
    assert got == [("A", 2, 4, 1, pytest.approx(1 / 4)), ("A", 4, 2, 1, pytest.approx(1 - 3 / 4 * 1 / 2))]


def period_cost(weeks, start, stop, penalty):
    n, late = (sum(w[k] for w in weeks[start:stop]) for k in (0, 1))
    return penalty - 2 * sum(x * math.log(x / n) for x in (late, n - late) if x)


def test_delay_levels_cost_least_of_all_cuts(spark):
    draw = random.Random(2)
    shipments, events, weeks = [], [], defaultdict(list)
    for carrier, levels in (("A", [0.1] * 4 + [0.9] * 4), (None, [0.5] * 5), ("B", [0.0, 1.0])):
        for week, level in enumerate(levels):
            late = [draw.random() < level for _ in range(draw.randrange(3, 12))]
            weeks[carrier].append((len(late), sum(late)))
            for flag in late:
                key = len(shipments)
                shipments.append({"shipment_id": key, "carrier": carrier, "shipment_date": d("2024-01-01") + dt.timedelta(14 * week + draw.randrange(7))})
                events.append({"event_id": key, "shipment_id": key, "delay_reason": "weather" if flag else "none"})
    got = defaultdict(list)
    found = delivery.delay_level_changes(frame(spark, schemas.SHIPMENTS, shipments), frame(spark, schemas.DELIVERY_EVENTS, events))
    for r in found.orderBy("carrier", "from_week").collect():
        got[r.carrier].append(((r.from_week - d("2024-01-01")).days // 14, (r.to_week - d("2024-01-01")).days // 14 + 1))
        own = weeks[r.carrier][got[r.carrier][-1][0] : got[r.carrier][-1][1]]
        assert (r.shipments, r.delayed_shipments) == tuple(map(sum, zip(*own)))
        assert r.delay_pct == pytest.approx(100 * r.delayed_shipments / r.shipments)
    for carrier, own in weeks.items():
        penalty = 3 * math.log(len(own))
        totals = []
        for k in range(len(own)):
            for cuts in itertools.combinations(range(1, len(own)), k):
                edges = [0, *cuts, len(own)]
                totals.append(sum(period_cost(own, a, b, penalty) for a, b in itertools.pairwise(edges)))
        assert [a for a, _ in got[carrier]] == [0, *[b for _, b in got[carrier][:-1]]] and got[carrier][-1][1] == len(own)
        assert sum(period_cost(own, a, b, penalty) for a, b in got[carrier]) == pytest.approx(min(totals))
    assert len(got["A"]) == 2


def test_peaks_hold_until_the_next_change(spark):
    trips = [("2024-01-01", "2024-01-04", None), ("2024-01-03", "2024-01-05", None), ("2024-01-10", "2024-01-09", "2024-01-12"), ("2024-01-12", "no", "2024-01-12"), ("2024-01-20", None, None)]
    rows = [{"shipment_id": i, "origin_warehouse_id": 1, "shipment_date": d(a), "actual_delivery": b, "estimated_delivery": c and d(c)} for i, (a, b, c) in enumerate(trips)]
    rows.append({"shipment_id": 9, "origin_warehouse_id": 2, "shipment_date": d("2024-01-01"), "actual_delivery": "2024-12-31"})
    got = planning.peak_shipments_under_way(frame(spark, schemas.SHIPMENTS, rows)).orderBy("warehouse_id").collect()
    # Two at once on January 3, 4 and 12.
    assert [tuple(r) for r in got] == [(1, 2, d("2024-01-03"), 3), (2, 1, d("2024-01-01"), 366)]


def test_transfers_move_the_most_at_the_least_cost(spark):
    draw = random.Random(7)
    countries = {w: draw.choice("AB") for w in range(1, 8)}
    stock = {(w, p): (draw.randrange(-5, 60), draw.randrange(-3, 50)) for w in [*countries, 99] for p in range(30) if draw.random() < 0.8}
    rows = [{"inventory_id": i, "warehouse_id": w, "product_id": p, "quantity_on_hand": q, "reorder_level": level} for i, ((w, p), (q, level)) in enumerate(stock.items())]
    sites = warehouses(spark, [{"warehouse_id": w, "country": c} for w, c in countries.items()])
    moves = planning.stock_transfers(frame(spark, schemas.INVENTORY, rows), frame(spark, schemas.PRODUCTS, []), sites).collect()
    sent, received, total, inside = Counter(), Counter(), Counter(), Counter()
    for m in moves:
        assert m.units >= 1 and m.cross_border == (countries[m.from_warehouse_id] != countries[m.to_warehouse_id])
        sent[m.from_warehouse_id, m.product_id] += m.units
        received[m.to_warehouse_id, m.product_id] += m.units
        total[m.product_id] += m.units
        inside[m.product_id] += 0 if m.cross_border else m.units
    assert len({(m.product_id, m.from_warehouse_id, m.to_warehouse_id) for m in moves}) == len(moves) > 30
    gap = {k: q - max(level, 0) for k, (q, level) in stock.items() if k[0] in countries}
    assert all(sent[k] <= max(g, 0) and received[k] <= max(-g, 0) for k, g in gap.items()) and sum(total.values()) == sum(received.values())

    def movable(product, sites):
        own = [g for (w, p), g in gap.items() if p == product and w in sites]
        return min(sum(g for g in own if g > 0), -sum(g for g in own if g < 0))

    for p in range(30):
        assert total[p] == movable(p, countries)
        # No plan can move more inside countries, and each unit moved inside one saves the border.
        assert inside[p] == sum(movable(p, [w for w, c in countries.items() if c == country]) for country in "AB")


def test_product_sets_match_a_count_of_all_sets(spark):
    draw = random.Random(5)
    orders = [draw.sample(range(12), draw.randrange(1, 6)) for _ in range(80)]
    items = [{"shipment_item_id": 100 * i + p, "shipment_id": i, "product_id": p, "quantity": 1} for i, products in enumerate(orders) for p in products]
    items += [{**r, "shipment_item_id": -r["shipment_item_id"] - 1} for r in items[:50]]
    links = [{"order_shipment_id": i, "order_id": i, "shipment_id": i} for i in range(80)] + [{"order_shipment_id": 80, "order_id": 0, "shipment_id": 1}]
    known = frame(spark, schemas.PRODUCTS, [{"product_id": p} for p in range(11)])
    held = [set(p) - {11} for p in orders]
    held[0] |= held[1]
    held = [h for h in held if h]
    got = baskets.products_ordered_together(frame(spark, schemas.ORDER_SHIPMENTS, links), frame(spark, schemas.SHIPMENT_ITEMS, items), known).collect()
    counts = Counter(s for h in held for k in range(2, len(h) + 1) for s in itertools.combinations(sorted(h), k))
    assert {tuple(r.product_ids): r.orders for r in got} == {s: n for s, n in counts.items() if n >= 5}
    share = Counter(p for h in held for p in h)
    for r in got:
        assert r.lift == pytest.approx(r.orders / len(held) / math.prod(share[p] / len(held) for p in r.product_ids))
    assert baskets.products_ordered_together(frame(spark, schemas.ORDER_SHIPMENTS, []), frame(spark, schemas.SHIPMENT_ITEMS, items), known).count() == 0


def common(a, b):
    """Length of the longest common subsequence."""
    if not a or not b:
        return 0
    return common(a[1:], b[1:]) + 1 if a[0] == b[0] else max(common(a[1:], b), common(a, b[1:]))


def test_departures_match_a_direct_comparison(spark):
    draw = random.Random(9)
    kinds = ["picked", "in_transit", "out_for_delivery", "delivered", "failed"]
    shipments, events, want = [], [], {}
    for key in range(120):
        status, seen = draw.choice(["delivered", "failed", "returned", None]), draw.choices(kinds, k=draw.randrange(1, 8))
        shipments.append({"shipment_id": key, "shipment_status": status})
        readable = [draw.random() < 0.9 for _ in seen]
        for i, (kind, ok) in enumerate(zip(seen, readable)):
            row = {"event_id": 10 * key + i, "shipment_id": key, "eventType": kind, "event_timestamp": f"2024-01-0{1 + i // 2} 10:00:00" if ok else "2024-01-01T10:00:00Z"}
            events += [row] * draw.randrange(1, 3)
        actual = [k for k, ok in zip(seen, readable) if ok]
        final = "failed" if status in ("failed", "returned") else "delivered"
        options = [[*kinds[:1], final], [*kinds[:2], final], [*kinds[:3], final], ["picked", "in_transit", "in_transit", "out_for_delivery", final]]
        best = min((len(o) + len(actual) - 2 * common(o, actual), len(o), len(o) - common(o, actual)) for o in options)
        if best[0]:
            want[key] = (best[1], best[2], best[0] - best[2])
    shipments.append({"shipment_id": 999, "shipment_status": "delivered"})
    got = tracking.tracking_departures(frame(spark, schemas.SHIPMENTS, shipments), frame(spark, schemas.DELIVERY_EVENTS, events)).collect()
    assert {r.shipment_id: tuple(r)[1:] for r in got} == want and len(got) == len(want)


def test_levels_cover_all_shipments(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    levels = reports.delay_level_changes(spark, root).toPandas()
    assert levels.shipments.sum() == spark.read.parquet(f"{root}/shipments.parquet").count()


def test_expected_costs_minimise_the_loss_whatever_some_wrong_weights(spark):
    draw = random.Random(4)
    level = {"A": 1.0, "B": 2.0, None: 0.5}
    shipments, true = [], {}
    for key in range(300):
        carrier, weight, to = draw.choice(list(level)), draw.uniform(1, 500), draw.choice([1, 2, None])
        cost = math.exp(level[carrier] + 0.3 * (to == 2) + 0.9 * math.log(weight) + draw.gauss(0, 0.03))
        if key % 10 == 0:
            weight *= 5
        shipments.append({"shipment_id": key, "carrier": carrier, "origin_warehouse_id": 1, "dest_warehouse_id": to, "totalWeight": money(f"{weight:.2f}"), "shipment_cost": money(f"{cost:.2f}")})
        true[key] = (carrier, to == 2, math.log(round(weight, 2)), math.log(round(cost, 2)))
    shipments += [{**shipments[0], "shipment_id": 900, "totalWeight": None}, {**shipments[0], "shipment_id": 901, "shipment_cost": money("0.00")}]
    sites = warehouses(spark, [{"warehouse_id": 1, "country": "A"}, {"warehouse_id": 2, "country": "B"}])
    table = frame(spark, schemas.SHIPMENTS, shipments)
    got = {r.shipment_id: r for r in costs.expected_costs(table, sites).collect()}
    assert set(got) == set(true)
    # At the minimum of a convex loss its slope is zero in every direction.
    residual = {k: math.log(r.cost_ratio) for k, r in got.items()}
    pull = {k: r / math.sqrt(1 + 100 * r * r) for k, r in residual.items()}
    for carrier in level:
        assert sum(p for k, p in pull.items() if true[k][0] == carrier) == pytest.approx(0, abs=1e-6)
    assert sum(p for k, p in pull.items() if true[k][1]) == pytest.approx(0, abs=1e-6)
    assert sum(p * true[k][2] for k, p in pull.items()) == pytest.approx(0, abs=1e-5)
    listed = {r.shipment_id for r in costs.misfit_shipment_costs(table, sites).collect()}
    assert listed == {k for k in true if k % 10 == 0}
    doubled = frame(spark, schemas.SHIPMENTS, [{**s, "shipment_cost": 2 * s["shipment_cost"]} for s in shipments])
    again = {r.shipment_id: r.cost_ratio for r in costs.expected_costs(doubled, sites).collect()}
    assert np.allclose([again[k] for k in got], [r.cost_ratio for r in got.values()], rtol=1e-6)
    assert costs.misfit_shipment_costs(table.limit(0), sites).count() == 0
