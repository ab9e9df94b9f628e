-- Month-over-month amount at product line, site, country and total level in one table.
WITH r AS (
  SELECT grouping(country, site, product_line) AS gid, country, site, product_line,
         coalesce(sum(amount) FILTER (WHERE period = '2025-12-01'), 0) AS c,
         coalesce(sum(amount) FILTER (WHERE period = '2025-11-01'), 0) AS p
  FROM allocation_facts WHERE dataset = 'alloc_final' AND period IN ('2025-12-01', '2025-11-01')
  GROUP BY ROLLUP (country, site, product_line)
)
SELECT CASE gid WHEN 0 THEN 'product_line' WHEN 1 THEN 'site' WHEN 3 THEN 'country' ELSE 'total' END AS level,
       country, site, product_line, CAST(c AS DECIMAL(28,2)) AS amount_current, CAST(p AS DECIMAL(28,2)) AS amount_previous,
       CAST(CASE WHEN CAST(coalesce(c, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(p, 0) * 100 AS HUGEINT) = 0 THEN 0 WHEN CAST(coalesce(c, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(p, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(p, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(c, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(p, 0) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(sign(CAST(coalesce(c, 0) * 100 AS HUGEINT) - CAST(coalesce(p, 0) * 100 AS HUGEINT)) * sign(CAST(coalesce(p, 0) * 100 AS HUGEINT)) * ((20000 * abs(CAST(coalesce(c, 0) * 100 AS HUGEINT) - CAST(coalesce(p, 0) * 100 AS HUGEINT)) + abs(CAST(coalesce(p, 0) * 100 AS HUGEINT))) // (2 * abs(CAST(coalesce(p, 0) * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 END AS DECIMAL(22,2)) AS pct_change
FROM r
