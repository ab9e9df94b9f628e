-- Latest month against the month before over the union of both months' groups.
WITH cur AS (
  SELECT country, site, sum(amount) AS amount FROM allocation_facts WHERE dataset = 'alloc_final' AND period = '2025-12-01' GROUP BY ALL
), prev AS (
  SELECT country, site, sum(amount) AS amount FROM allocation_facts WHERE dataset = 'alloc_final' AND period = '2025-11-01' GROUP BY ALL
), j AS (
  SELECT c.country, c.site, CASE WHEN p.site IS NULL AND p.country IS NULL THEN 'new' ELSE 'both' END AS change,
         c.amount AS amount_current, p.amount AS amount_previous
  FROM cur c LEFT JOIN prev p ON c.country = p.country AND c.site = p.site
  UNION ALL
  SELECT p.country, p.site, 'vanished', NULL, p.amount FROM prev p
  WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.country = p.country AND c.site = p.site)
)
SELECT country, site, change, amount_current, amount_previous,
       CAST(coalesce(amount_current, 0) - coalesce(amount_previous, 0) AS DECIMAL(29,2)) AS delta,
       CAST(CASE WHEN CAST(coalesce(amount_current, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(amount_previous, 0) * 100 AS HUGEINT) = 0 THEN 0 WHEN CAST(coalesce(amount_current, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(amount_previous, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(amount_previous, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(amount_current, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(amount_previous, 0) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(sign(CAST(coalesce(amount_current, 0) * 100 AS HUGEINT) - CAST(coalesce(amount_previous, 0) * 100 AS HUGEINT)) * sign(CAST(coalesce(amount_previous, 0) * 100 AS HUGEINT)) * ((20000 * abs(CAST(coalesce(amount_current, 0) * 100 AS HUGEINT) - CAST(coalesce(amount_previous, 0) * 100 AS HUGEINT)) + abs(CAST(coalesce(amount_previous, 0) * 100 AS HUGEINT))) // (2 * abs(CAST(coalesce(amount_previous, 0) * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 END AS DECIMAL(22,2)) AS pct_change
FROM j
