-- Percent table with each group's per-type thresholds, no default applied.
WITH cur AS (
  SELECT country, site, sum(amount) AS amount, sum(units) AS units, sum(hours) AS hours, count(*) AS n
  FROM allocation_facts WHERE dataset = 'alloc_final' AND period = '2025-12-01' GROUP BY country, site
), prev AS (
  SELECT country, site, sum(amount) AS amount, sum(units) AS units, sum(hours) AS hours, count(*) AS n
  FROM allocation_facts WHERE dataset = 'alloc_final' AND period = '2025-11-01' GROUP BY country, site
), aligned AS (
  SELECT c.country, c.site,
         c.amount AS amount_current, c.units AS units_current, c.hours AS hours_current,
         p.amount AS amount_previous, p.units AS units_previous, p.hours AS hours_previous
  FROM cur c LEFT JOIN prev p ON c.country = p.country AND c.site = p.site
), rules AS (
  SELECT country_code,
         max(CASE WHEN metric_type = 'Cost' THEN threshold END) AS cost_threshold,
         max(CASE WHEN metric_type = 'Unit' THEN threshold END) AS unit_threshold,
         max(CASE WHEN metric_type = 'Hour' THEN threshold END) AS hour_threshold
  FROM threshold_rules
  WHERE pipeline = 'allocation' AND module = 'final_transform' AND metric_type IN ('Cost', 'Unit', 'Hour')
  GROUP BY country_code
), pct AS (
  SELECT country, site, CAST(CASE WHEN CAST(coalesce(amount_current, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(amount_previous, 0) * 100 AS HUGEINT) = 0 THEN 0 WHEN CAST(coalesce(amount_current, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(amount_previous, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(amount_previous, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(amount_current, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(amount_previous, 0) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(sign(CAST(coalesce(amount_current, 0) * 100 AS HUGEINT) - CAST(coalesce(amount_previous, 0) * 100 AS HUGEINT)) * sign(CAST(coalesce(amount_previous, 0) * 100 AS HUGEINT)) * ((20000 * abs(CAST(coalesce(amount_current, 0) * 100 AS HUGEINT) - CAST(coalesce(amount_previous, 0) * 100 AS HUGEINT)) + abs(CAST(coalesce(amount_previous, 0) * 100 AS HUGEINT))) // (2 * abs(CAST(coalesce(amount_previous, 0) * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 END AS DECIMAL(22,2)) AS amount_pct_change, CAST(CASE WHEN CAST(coalesce(units_current, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(units_previous, 0) * 100 AS HUGEINT) = 0 THEN 0 WHEN CAST(coalesce(units_current, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(units_previous, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(units_previous, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(units_current, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(units_previous, 0) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(sign(CAST(coalesce(units_current, 0) * 100 AS HUGEINT) - CAST(coalesce(units_previous, 0) * 100 AS HUGEINT)) * sign(CAST(coalesce(units_previous, 0) * 100 AS HUGEINT)) * ((20000 * abs(CAST(coalesce(units_current, 0) * 100 AS HUGEINT) - CAST(coalesce(units_previous, 0) * 100 AS HUGEINT)) + abs(CAST(coalesce(units_previous, 0) * 100 AS HUGEINT))) // (2 * abs(CAST(coalesce(units_previous, 0) * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 END AS DECIMAL(22,2)) AS units_pct_change, CAST(CASE WHEN CAST(coalesce(hours_current, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(hours_previous, 0) * 100 AS HUGEINT) = 0 THEN 0 WHEN CAST(coalesce(hours_current, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(hours_previous, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(hours_previous, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(hours_current, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(hours_previous, 0) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(sign(CAST(coalesce(hours_current, 0) * 100 AS HUGEINT) - CAST(coalesce(hours_previous, 0) * 100 AS HUGEINT)) * sign(CAST(coalesce(hours_previous, 0) * 100 AS HUGEINT)) * ((20000 * abs(CAST(coalesce(hours_current, 0) * 100 AS HUGEINT) - CAST(coalesce(hours_previous, 0) * 100 AS HUGEINT)) + abs(CAST(coalesce(hours_previous, 0) * 100 AS HUGEINT))) // (2 * abs(CAST(coalesce(hours_previous, 0) * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 END AS DECIMAL(22,2)) AS hours_pct_change FROM aligned
)
SELECT p.country, p.site, p.amount_pct_change, p.units_pct_change, p.hours_pct_change,
       CAST(r.cost_threshold AS DECIMAL(22,2)) AS cost_threshold,
       CAST(r.unit_threshold AS DECIMAL(22,2)) AS unit_threshold,
       CAST(r.hour_threshold AS DECIMAL(22,2)) AS hour_threshold
FROM pct p LEFT JOIN rules r ON p.country = r.country_code
