-- One row per unit shipped on each shipment line.
SELECT shipment_item_id, CAST(u.unit_no AS INTEGER) AS unit_no, shipment_id, product_id
FROM shipment_items, LATERAL (SELECT unnest(range(1, quantity + 1)) AS unit_no) u
WHERE quantity >= 1
