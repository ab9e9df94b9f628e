-- One summary row per stored snapshot.
SELECT dataset, period, count(*) AS rows, count(DISTINCT row_id) AS distinct_row_ids,
       count(DISTINCT delivery_id) AS deliveries, sum(amount) AS amount, sum(units) AS units, sum(hours) AS hours,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM allocation_facts GROUP BY dataset, period
