"""Absent tables, rounding ties, hot keys and retried snapshots, with expected values worked out by hand."""

from pyspark.sql import functions as F

from freightlens.functions.sequence import with_sequence
from freightlens.operators import checks, costs, stock, validation
from freightlens.plans import derivations, quality
from freightlens.sources import snapshots
from freightlens.tables import read_table


def test_absent_table_is_reported_missing(spark, data_dir, scratch):
    for name in validation.VALIDATION_ORDER:
        if name != "inventory":
            stored = "customer_orders" if name == "orders" else name
            read_table(spark, f"{data_dir}/sf0.001", name).limit(5).write.parquet(f"{scratch}/{stored}.parquet")
    got = {r.table_name: r for r in quality.reconcile_row_counts(spark, scratch).collect()}
    assert (got["inventory"].row_count, got["inventory"].status, got["inventory"].differs) == (None, "MISSING", True)
    assert got["TOTAL"].row_count == 40


def test_turnover_rounds_exact_ties_up(spark):
    products = spark.createDataFrame([(i, "toys") for i in range(4)], "product_id long, productCategory string")
    # Mean stock per product: 1/3, 1/3, 1/3 and 4/5; together 1.8, on average 0.45.
    rows = [(i, q) for i in range(3) for q in (1, 0, 0)] + [(3, q) for q in (1, 1, 1, 1, 0)]
    inventory = spark.createDataFrame(rows, "product_id long, quantity_on_hand int")
    items = spark.createDataFrame([(0, 9)], "product_id long, quantity int")
    row = stock.inventory_turnover(products, items, inventory).first()
    assert (row.avg_inventory, row.avg_shipped, row.turnover_ratio) == (0.5, 9.0, 5.0)


def test_orphans_are_counted_per_key_before_the_join(spark):
    lines = spark.createDataFrame([(7,)] * 50 + [(8,), (None,)], "product_id long")
    products = spark.createDataFrame([(7,), (7,), (9,)], "product_id long")
    counts = checks.orphan_counts(lines, "product_id", products, "product_id")
    assert tuple(counts.first()) == (52, 2)
    assert tuple(checks.orphan_counts(lines.limit(0), "product_id", products, "product_id").first()) == (0, 0)


def test_sequence_over_many_partitions_with_a_hot_key(spark):
    df = spark.range(3000).withColumn("k", F.when(F.col("id") % 3 > 0, F.lit(5)).otherwise(F.col("id") % 7)).repartition(7)
    got = with_sequence(df, [F.col("k"), F.col("id")], partitions=300).collect()
    assert [r.seq for r in sorted(got, key=lambda r: (r.k, r.id))] == list(range(1, 3001))


def test_retried_batch_leaves_a_committed_version_alone(spark, scratch):
    snapshots.publish(spark.range(3), scratch, version=1)
    snapshots.publish(spark.range(9), scratch, version=1)
    assert snapshots.read_latest(spark, scratch).count() == 3


def test_losses_on_arrival_by_hand(spark):
    items = spark.createDataFrame(
        [(1, 1, 2, "good"), (1, 1, 1, "damaged"), (1, 2, 5, "missing"), (1, 1, 9, None), (1, 8, 9, "damaged"), (9, 1, 9, "damaged")],
        "shipment_id long, product_id long, quantity int, conditionOnArrival string",
    )
    products = spark.createDataFrame([(1, "toys"), (2, "toys")], "product_id long, productCategory string").withColumn("unitCost", F.when(F.col("product_id") == 1, F.lit("1.50")).cast("decimal(10,2)"))
    shipments = spark.createDataFrame([(1, None)], "shipment_id long, carrier string")
    (row,) = costs.arrival_losses(items, shipments, products).collect()
    assert (row.carrier, row.lines, row.damaged_lines, row.missing_lines, str(row.lost_value)) == (None, 3, 1, 1, "1.50")
    assert abs(row.loss_pct - 100 / 3) < 1e-9


def test_dates_shift_by_each_number_of_days_alike(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    estimates = read_table(spark, root, "shipments").select("shipment_id", "estimated_delivery")
    days = F.datediff(F.to_date("actual_delivery"), "estimated_delivery").alias("days")
    got = {r.days: r["count"] for r in derivations.shift_dates(spark, root).join(estimates, "shipment_id").groupBy(days).count().collect()}
    nulls, n = got.pop(None, 0), sum(got.values())
    assert nulls == estimates.where("estimated_delivery is null").count()
    assert sorted(got) == [-2, -1, 0, 1, 2, 3]
    assert all(abs(c - n / 6) <= 5 * (n * 5 / 36) ** 0.5 for c in got.values())
