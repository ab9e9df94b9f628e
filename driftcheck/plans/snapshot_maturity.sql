-- Rows and amount known of each snapshot after each of its deliveries.
WITH known AS (
  SELECT d.delivery_id AS after, f.row_id, f.amount
  FROM snapshot_manifest d
  JOIN snapshot_manifest e ON e.dataset = d.dataset AND e.period = d.period AND e.delivered_at <= d.delivered_at
  JOIN allocation_facts f ON f.delivery_id = e.delivery_id
  QUALIFY row_number() OVER (PARTITION BY d.delivery_id, f.row_id ORDER BY f.loaded_at DESC, f.delivery_id DESC) = 1
), totals AS (
  SELECT m.*, count(k.row_id) AS known_rows, coalesce(sum(k.amount), 0)::DECIMAL(28, 2) AS known_amount
  FROM (SELECT delivery_id, dataset, period, delivered_at FROM snapshot_manifest) m LEFT JOIN known k ON after = delivery_id
  GROUP BY ALL
)
SELECT *, known_amount::DOUBLE / nullif(last_value(known_amount) OVER (
  PARTITION BY dataset, period ORDER BY delivered_at ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0)::DOUBLE
FROM totals
