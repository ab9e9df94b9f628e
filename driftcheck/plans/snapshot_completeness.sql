-- Per dataset and period: deliveries, replacements, completeness and stored rows.
WITH c AS (SELECT delivery_id, count(*) AS n FROM allocation_facts GROUP BY delivery_id)
SELECT dataset, period, count(*) AS deliveries, count(*) FILTER (WHERE status = 'replacement') AS replacements,
       bool_or(status = 'complete') AS has_complete, max(delivered_at) AS last_delivered_at,
       coalesce(sum(c.n), 0) AS fact_rows,
       bool_or(status = 'complete') AND NOT bool_or(status = 'partial') AS ready
FROM snapshot_manifest m LEFT JOIN c USING (delivery_id)
GROUP BY dataset, period
