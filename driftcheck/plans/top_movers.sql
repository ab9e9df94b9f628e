-- The ten (country, site) groups per dataset with the largest absolute amount change.
WITH cur AS (
  SELECT dataset, country, site, sum(amount) AS amount FROM allocation_facts WHERE period = '2025-12-01' GROUP BY ALL
), prev AS (
  SELECT dataset, country, site, sum(amount) AS amount FROM allocation_facts WHERE period = '2025-11-01' GROUP BY ALL
), pc AS (
  SELECT c.dataset, c.country, c.site, CAST(CASE WHEN CAST(coalesce(c.amount, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(p.amount, 0) * 100 AS HUGEINT) = 0 THEN 0 WHEN CAST(coalesce(c.amount, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(p.amount, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(p.amount, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(c.amount, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(p.amount, 0) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(sign(CAST(coalesce(c.amount, 0) * 100 AS HUGEINT) - CAST(coalesce(p.amount, 0) * 100 AS HUGEINT)) * sign(CAST(coalesce(p.amount, 0) * 100 AS HUGEINT)) * ((20000 * abs(CAST(coalesce(c.amount, 0) * 100 AS HUGEINT) - CAST(coalesce(p.amount, 0) * 100 AS HUGEINT)) + abs(CAST(coalesce(p.amount, 0) * 100 AS HUGEINT))) // (2 * abs(CAST(coalesce(p.amount, 0) * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 END AS DECIMAL(22,2)) AS pct_change
  FROM cur c LEFT JOIN prev p ON c.dataset = p.dataset AND c.country = p.country AND c.site = p.site
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY abs(pct_change) DESC, country ASC NULLS FIRST, site ASC NULLS FIRST) AS rk
  FROM pc WHERE pct_change IS NOT NULL
)
SELECT dataset, country, site, pct_change, CAST(rk AS INTEGER) AS rank FROM ranked WHERE rk <= 10
