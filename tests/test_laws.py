"""Laws of operators whose exact output depends on keyed-hash draws or on partitioning."""

import os

import pytest
from pyspark.sql import functions as F

from freightlens import schemas
from freightlens.functions.sequence import with_sequence
from freightlens.operators import derive, quality, sampling, validation
from freightlens.tables import Tables


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return Tables(spark, os.path.join(data_dir, "odd"))


def test_sequence_is_gap_free_and_ordered_with_a_hot_key(spark):
    # One key holds a third of the rows.
    df = spark.range(0, 30000).select(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"), F.col("id"))
    seq = with_sequence(df.repartition(5), [F.col("k"), F.col("id")], partitions=16).collect()
    by_seq = sorted(seq, key=lambda r: r.seq)
    assert [r.seq for r in by_seq] == list(range(1, 30001))
    assert [(r.k, r.id) for r in by_seq] == sorted((r.k, r.id) for r in seq)


def test_sample_exact_count_and_repeatability(t):
    eligible = t.orders.filter(F.col("order_status").isin("delivered", "shipped")).select("order_id", "order_date")
    n = eligible.count()
    a = sampling.sample_exact(eligible, "order_id", "0.9", seed=7)
    b = sampling.sample_exact(eligible.repartition(13), "order_id", "0.9", seed=7)
    ids_a = [r.order_id for r in a.collect()]
    assert len(ids_a) == n * 9 // 10 == len(set(ids_a))
    assert set(ids_a) == {r.order_id for r in b.collect()}
    assert sampling.sample_exact(eligible, "order_id", "1", seed=7).count() == n


def test_inject_nulls_exact(t):
    o = t.orders.select("order_id", "orderPriority")
    out = sampling.inject_nulls(o, "order_id", "orderPriority", "0.04", seed=3, mark="_hit")
    n = o.count()
    hits = out.filter("_hit").count()
    assert hits == n * 4 // 100
    joined = out.join(o.withColumnRenamed("orderPriority", "before"), "order_id")
    assert joined.filter(F.col("orderPriority").isNotNull() & (F.col("orderPriority") != F.col("before"))).count() == 0
    nulls_in, nulls_out = o.filter("orderPriority IS NULL").count(), out.filter("orderPriority IS NULL").count()
    assert hits <= nulls_out <= nulls_in + hits


def test_inject_negatives_hits_target_exactly(t):
    inv = t.inventory.select("inventory_id", "quantity_on_hand")
    out = sampling.inject_negatives(inv, "inventory_id", "quantity_on_hand", "0.03", seed=5)
    known = inv.filter("quantity_on_hand IS NOT NULL").count()
    assert out.filter("quantity_on_hand < 0").count() == known * 3 // 100
    before = inv.filter("quantity_on_hand < 0").count()
    changed = out.join(inv.withColumnRenamed("quantity_on_hand", "q0"), "inventory_id").filter(~F.col("quantity_on_hand").eqNullSafe(F.col("q0"))).count()
    assert changed == abs(known * 3 // 100 - before)


def test_inject_orphans_and_detection(t):
    items = t.shipment_items.select("shipment_item_id", "product_id")
    top = t.products.agg(F.max("product_id")).first()[0]
    out = sampling.inject_orphans(items, "shipment_item_id", "product_id", t.products, "product_id", "0.09", seed=2, mark="_hit")
    hit = out.filter("_hit")
    assert hit.count() == items.count() * 9 // 100
    assert hit.filter(F.col("product_id") <= top).count() == 0
    before = quality.dq_orphan_products(items, t.products).first()["orphaned_count"]
    after = quality.dq_orphan_products(out.drop("_hit"), t.products).first()["orphaned_count"]
    assert after >= before


def test_inject_backdated_within_nine_days(t):
    o = t.orders.select("order_id", "order_date", "requested_delivery_date")
    out = sampling.inject_backdated(o, "order_id", "requested_delivery_date", "order_date", "0.05", seed=4, mark="_hit")
    hit = out.filter("_hit").withColumn("gap", F.datediff("order_date", F.to_date("requested_delivery_date")))
    assert hit.count() == o.count() * 5 // 100
    assert hit.filter((F.col("gap") < 1) | (F.col("gap") > 9)).count() == 0
    kept = out.filter(~F.col("_hit")).join(o.withColumnRenamed("requested_delivery_date", "r0"), ["order_id", "order_date"])
    assert kept.filter(~F.col("requested_delivery_date").eqNullSafe(F.col("r0"))).count() == 0


def test_inject_duplicate_keys_copies_donor_values(spark):
    p = spark.range(1, 2001).select(F.col("id").alias("product_id"), F.concat(F.lit("SKU-"), F.col("id").cast("string")).alias("sku"))
    out = sampling.inject_duplicate_keys(p, "product_id", "sku", "0.005", seed=9, mark="_hit")
    changed = out.join(p.withColumnRenamed("sku", "s0"), "product_id").filter(F.col("sku") != F.col("s0"))
    assert changed.count() == 10 == out.filter("_hit").count()
    donors = {r.sku for r in changed.select("sku").collect()}
    assert len(donors) == 10 and donors <= {r.sku for r in p.collect()}
    assert validation.validate_duplicate_skus(out.drop("_hit")).first()["duplicate_sku_count"] == 10


def test_drop_children_removes_whole_parents(t):
    e = t.delivery_events
    out = sampling.drop_children(e, "shipment_id", "0.15", seed=1)
    parents = e.select("shipment_id").distinct().count()
    kept = out.select("shipment_id").distinct().count()
    assert parents - kept == parents * 15 // 100
    per_in = {r.shipment_id: r["count"] for r in e.groupBy("shipment_id").count().collect()}
    per_out = {r.shipment_id: r["count"] for r in out.groupBy("shipment_id").count().collect()}
    assert all(per_in[k] == v for k, v in per_out.items())


def test_perturb_values_bounds(t):
    s = t.shipments.select("shipment_id", "totalWeight")
    out = sampling.perturb_values(s, "shipment_id", "totalWeight", seed=11)
    j = out.join(s.withColumnRenamed("totalWeight", "w0"), "shipment_id")
    changed = j.filter(~F.col("totalWeight").eqNullSafe(F.col("w0")))
    assert changed.filter(F.col("w0").isNull()).count() == 0
    assert changed.filter((F.col("totalWeight") < F.col("w0") * 0.5 - 0.005) | (F.col("totalWeight") > F.col("w0") * 1.8 + 0.005)).count() == 0
    assert changed.count() <= s.filter("totalWeight IS NOT NULL").count() // 10


def test_assign_weighted_laws(t):
    s = t.shipments.select("shipment_id")
    choices = {"A": 5, "B": 3, "C": 0, "D": 2}
    a = sampling.assign_weighted(s, "shipment_id", choices, seed=8, name="c")
    b = sampling.assign_weighted(s.repartition(7), "shipment_id", choices, seed=8, name="c")
    counts = {r.c: r["count"] for r in a.groupBy("c").count().collect()}
    n = s.count()
    assert set(counts) <= {"A", "B", "D"}
    for k, w in (("A", 0.5), ("B", 0.3), ("D", 0.2)):
        assert abs(counts[k] - n * w) <= 5 * (n * w * (1 - w)) ** 0.5
    assert a.exceptAll(b).count() == 0


def test_allocate_total_sums_exactly(t):
    w = t.warehouses.select("warehouse_id", "capacitySqft")
    out = sampling.allocate_total(w, "warehouse_id", "capacitySqft", 1000000, 1)
    r = out.agg(F.sum("allocated").alias("s"), F.min("allocated").alias("m")).first()
    assert (r.s, r.m >= 1) == (1000000, True)


def test_throughput_weights_sum_to_one(t):
    got = derive.throughput_weights(t.warehouses).agg(F.sum("throughput_weight"), F.min("throughput_weight")).first()
    assert abs(got[0] - 1.0) < 1e-9 and got[1] >= 0


def test_draw_by_group_ranges(t):
    params = {"hub": ("uniform_int", 100000, 500000), "regional": ("uniform_int", 20000, 100000)}
    out = sampling.draw_by_group(t.warehouses, "warehouse_id", "warehouse_type", params, seed=3, name="cap")
    for r in out.collect():
        if r.warehouse_type in params:
            lo, hi = params[r.warehouse_type][1:]
            assert lo <= r.cap <= hi
        else:
            assert r.cap is None


def test_link_by_rank_alignment(spark):
    o = spark.createDataFrame([(i, "delivered") for i in range(1, 6)], "order_id long, order_status string").withColumn("order_date", F.date_add(F.lit("2024-01-01").cast("date"), F.col("order_id").cast("int")))
    s = spark.createDataFrame([(10 + j,) for j in range(3)], "shipment_id long").withColumn("shipment_date", F.date_add(F.lit("2024-01-01").cast("date"), (F.col("shipment_id") - 10).cast("int") * 3))
    got = {r.order_id: r.shipment_id for r in derive.link_by_rank(o, s).collect()}
    assert got == {1: 10, 2: 10, 3: 11, 4: 11, 5: 12}


def test_explode_counts_units(spark):
    items = spark.createDataFrame([(1, 3), (2, 0), (3, -1), (4, 1)], "shipment_item_id long, quantity int")
    got = sorted((r.shipment_item_id, r.unit_no) for r in sampling.explode_counts(items, "quantity").collect())
    assert got == [(1, 1), (1, 2), (1, 3), (4, 1)]


def test_dashboard_and_validation_agree(t):
    d1 = quality.dq_orphan_products(t.shipment_items, t.products).first()
    v4 = validation.validate_orphan_products(t.shipment_items, t.products).first()
    assert (d1.orphaned_count, d1.total_items, d1.orphaned_pct) == (v4.orphaned_count, v4.total_items, v4.orphaned_pct)
    d4 = quality.dq_missing_events(t.shipments, t.delivery_events).first()
    v6 = validation.validate_missing_events(t.shipments, t.delivery_events).first()
    assert (d4.missing_count, d4.total_shipments) == (v6.missing_count, v6.total_shipments)


def test_reports_survive_repartition(t):
    from freightlens.operators import delivery

    a = delivery.on_time_delivery(t.shipments)
    b = delivery.on_time_delivery(t.shipments.repartition(11, "carrier"))
    assert a.collect() == b.collect()
    assert a.filter(F.col("on_time") + F.col("late") != F.col("total_delivered")).count() == 0


def test_specs_cover_stored_schemas(t):
    for spec in schemas.TABLES:
        stored = getattr(t, spec.name if spec.name != "customer_orders" else "orders").schema
        assert [(f.name, f.dataType) for f in stored.fields] == list(spec.columns)


def test_approx_percentiles_stay_within_rank_error(t):
    from freightlens.operators import approx

    counts = sorted(r["count"] for r in t.orders.groupBy("customer_id").count().collect())
    n = len(counts)
    got = approx.approx_order_count_percentiles(t.orders).first()
    for name, p in (("p50_orders", 0.5), ("p75_orders", 0.75), ("p90_orders", 0.9), ("p95_orders", 0.95), ("p99_orders", 0.99)):
        v = got[name]
        assert v in counts
        lo, hi = counts.index(v), n - 1 - counts[::-1].index(v)
        assert lo - 0.01 * n <= p * n <= hi + 1 + 0.01 * n, name
    assert got["max_orders"] == counts[-1]
