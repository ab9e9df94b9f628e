-- The breach table a streamed check converges to once every row has arrived.
WITH cur AS (
  SELECT country, site, sum(amount) AS a, sum(units) AS u, sum(hours) AS h
  FROM allocation_facts
  WHERE dataset = 'alloc_final' AND period = '2025-12-01'
  GROUP BY country, site
), prev AS (
  SELECT country, site, sum(amount) AS a, sum(units) AS u, sum(hours) AS h
  FROM allocation_facts
  WHERE dataset = 'alloc_final' AND period = '2025-11-01'
  GROUP BY country, site
), pairs AS (
  SELECT c.country, c.site,
         CAST(coalesce(c.a, 0) * 100 AS HUGEINT) AS ca, CAST(coalesce(p.a, 0) * 100 AS HUGEINT) AS pa,
         CAST(coalesce(c.u, 0) * 100 AS HUGEINT) AS cu, CAST(coalesce(p.u, 0) * 100 AS HUGEINT) AS pu,
         CAST(coalesce(c.h, 0) * 100 AS HUGEINT) AS ch, CAST(coalesce(p.h, 0) * 100 AS HUGEINT) AS ph
  FROM cur c LEFT JOIN prev p ON c.country = p.country AND c.site = p.site
), pct AS (
  SELECT country, site,
    CAST(CASE WHEN ca = 0 AND pa = 0 THEN 0 WHEN ca = 0 AND pa > 0 THEN 100 WHEN pa = 0 AND ca > 0 THEN 100
              WHEN pa = 0 THEN NULL
              ELSE CAST(sign(ca - pa) * sign(pa) * ((20000 * abs(ca - pa) + abs(pa)) // (2 * abs(pa))) AS DECIMAL(38,2)) * 0.01
         END AS DECIMAL(22,2)) AS amount_pct_change,
    CAST(CASE WHEN cu = 0 AND pu = 0 THEN 0 WHEN cu = 0 AND pu > 0 THEN 100 WHEN pu = 0 AND cu > 0 THEN 100
              WHEN pu = 0 THEN NULL
              ELSE CAST(sign(cu - pu) * sign(pu) * ((20000 * abs(cu - pu) + abs(pu)) // (2 * abs(pu))) AS DECIMAL(38,2)) * 0.01
         END AS DECIMAL(22,2)) AS units_pct_change,
    CAST(CASE WHEN ch = 0 AND ph = 0 THEN 0 WHEN ch = 0 AND ph > 0 THEN 100 WHEN ph = 0 AND ch > 0 THEN 100
              WHEN ph = 0 THEN NULL
              ELSE CAST(sign(ch - ph) * sign(ph) * ((20000 * abs(ch - ph) + abs(ph)) // (2 * abs(ph))) AS DECIMAL(38,2)) * 0.01
         END AS DECIMAL(22,2)) AS hours_pct_change
  FROM pairs
), rules AS (
  SELECT country_code,
         max(CASE WHEN metric_type = 'Cost' THEN threshold END) AS cost_t,
         max(CASE WHEN metric_type = 'Unit' THEN threshold END) AS unit_t,
         max(CASE WHEN metric_type = 'Hour' THEN threshold END) AS hour_t
  FROM threshold_rules
  WHERE pipeline = 'allocation' AND module = 'final_transform' AND metric_type IN ('Cost', 'Unit', 'Hour')
  GROUP BY country_code
), checked AS (
  SELECT p.*,
         CAST(coalesce(r.cost_t, 15) AS DECIMAL(22,2)) AS cost_threshold,
         CAST(coalesce(r.unit_t, 15) AS DECIMAL(22,2)) AS unit_threshold,
         CAST(coalesce(r.hour_t, 15) AS DECIMAL(22,2)) AS hour_threshold
  FROM pct p LEFT JOIN rules r ON p.country = r.country_code
)
SELECT country, site, amount_pct_change, units_pct_change, hours_pct_change,
       cost_threshold, unit_threshold, hour_threshold
FROM checked
WHERE coalesce(abs(amount_pct_change) > cost_threshold, false)
   OR coalesce(abs(units_pct_change) > unit_threshold, false)
   OR coalesce(abs(hours_pct_change) > hour_threshold, false)
ORDER BY country NULLS FIRST, site NULLS FIRST
