-- Declared row counts of each delivery against the rows stored for it.
WITH c AS (SELECT delivery_id, count(*) AS n, count(DISTINCT row_id) AS d FROM allocation_facts GROUP BY delivery_id)
SELECT m.delivery_id, m.dataset, m.period, m.status, m.declared_rows,
       coalesce(c.n, 0) AS actual_rows, coalesce(c.d, 0) AS distinct_rows,
       coalesce(c.n, 0) - m.declared_rows AS difference,
       coalesce(m.declared_rows = coalesce(c.n, 0), false) AS matches
FROM snapshot_manifest m LEFT JOIN c ON m.delivery_id = c.delivery_id
