-- Deliveries carrying exact repeated rows.
WITH r AS (SELECT delivery_id, count(*) AS rows FROM allocation_facts GROUP BY delivery_id),
     d AS (SELECT delivery_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM allocation_facts) GROUP BY delivery_id)
SELECT r.delivery_id, r.rows, d.distinct_rows, r.rows - d.distinct_rows AS repeated_rows
FROM r JOIN d USING (delivery_id) WHERE r.rows > d.distinct_rows
