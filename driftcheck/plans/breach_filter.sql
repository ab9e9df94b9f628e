-- Extract dataset breaches by country and product line for cost and units (default 20).
WITH cur AS (
  SELECT country, product_line, sum(amount) AS amount, sum(units) AS units
  FROM allocation_facts WHERE dataset = 'alloc_extract' AND period = '2025-12-01' GROUP BY country, product_line
), prev AS (
  SELECT country, product_line, sum(amount) AS amount, sum(units) AS units
  FROM allocation_facts WHERE dataset = 'alloc_extract' AND period = '2025-11-01' GROUP BY country, product_line
), pct AS (
  SELECT c.country, c.product_line, CAST(CASE WHEN CAST(coalesce(c.amount, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(p.amount, 0) * 100 AS HUGEINT) = 0 THEN 0 WHEN CAST(coalesce(c.amount, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(p.amount, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(p.amount, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(c.amount, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(p.amount, 0) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(sign(CAST(coalesce(c.amount, 0) * 100 AS HUGEINT) - CAST(coalesce(p.amount, 0) * 100 AS HUGEINT)) * sign(CAST(coalesce(p.amount, 0) * 100 AS HUGEINT)) * ((20000 * abs(CAST(coalesce(c.amount, 0) * 100 AS HUGEINT) - CAST(coalesce(p.amount, 0) * 100 AS HUGEINT)) + abs(CAST(coalesce(p.amount, 0) * 100 AS HUGEINT))) // (2 * abs(CAST(coalesce(p.amount, 0) * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 END AS DECIMAL(22,2)) AS amount_pct_change, CAST(CASE WHEN CAST(coalesce(c.units, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(p.units, 0) * 100 AS HUGEINT) = 0 THEN 0 WHEN CAST(coalesce(c.units, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(p.units, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(p.units, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(c.units, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(p.units, 0) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(sign(CAST(coalesce(c.units, 0) * 100 AS HUGEINT) - CAST(coalesce(p.units, 0) * 100 AS HUGEINT)) * sign(CAST(coalesce(p.units, 0) * 100 AS HUGEINT)) * ((20000 * abs(CAST(coalesce(c.units, 0) * 100 AS HUGEINT) - CAST(coalesce(p.units, 0) * 100 AS HUGEINT)) + abs(CAST(coalesce(p.units, 0) * 100 AS HUGEINT))) // (2 * abs(CAST(coalesce(p.units, 0) * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 END AS DECIMAL(22,2)) AS units_pct_change
  FROM cur c LEFT JOIN prev p ON c.country = p.country AND c.product_line = p.product_line
), rules AS (
  SELECT country_code,
         max(CASE WHEN metric_type = 'Cost' THEN threshold END) AS cost_t,
         max(CASE WHEN metric_type = 'Unit' THEN threshold END) AS unit_t
  FROM threshold_rules
  WHERE pipeline = 'allocation' AND module = 'extract' AND metric_type IN ('Cost', 'Unit')
  GROUP BY country_code
), checked AS (
  SELECT p.*, CAST(coalesce(r.cost_t, 20) AS DECIMAL(22,2)) AS cost_threshold,
         CAST(coalesce(r.unit_t, 20) AS DECIMAL(22,2)) AS unit_threshold,
         CAST(20 AS DECIMAL(22,2)) AS hour_threshold
  FROM pct p LEFT JOIN rules r ON p.country = r.country_code
)
SELECT country, product_line, amount_pct_change, units_pct_change, cost_threshold, unit_threshold, hour_threshold
FROM checked
WHERE coalesce(abs(amount_pct_change) > cost_threshold, false)
   OR coalesce(abs(units_pct_change) > unit_threshold, false)
