-- Row ids stored in several versions with first and latest amount.
WITH v AS (SELECT DISTINCT * FROM allocation_facts),
r AS (
  SELECT row_id, count(*) AS versions,
         arg_min_null(amount, (loaded_at, delivery_id)) AS first_amount,
         arg_max_null(amount, (loaded_at, delivery_id)) AS last_amount,
         arg_max(dataset, (loaded_at, delivery_id)) AS dataset,
         arg_max(period, (loaded_at, delivery_id)) AS period
  FROM v GROUP BY row_id
)
SELECT row_id, dataset, period, versions, first_amount, last_amount, last_amount - first_amount AS amount_change
FROM r WHERE versions >= 2
