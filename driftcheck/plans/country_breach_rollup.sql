-- Per dataset and country: site groups checked and breaching in the latest month pair.
WITH owners(dataset, pipeline, module) AS (
  VALUES ('alloc_final', 'allocation', 'final_transform'), ('alloc_extract', 'allocation', 'extract'),
         ('fleet_actuals', 'fleet', 'actuals'), ('plan_forecast', 'planning', 'forecast')
), cur AS (
  SELECT dataset, country, site, sum(amount) AS amount, sum(units) AS units, sum(hours) AS hours
  FROM allocation_facts WHERE period = '2025-12-01' GROUP BY ALL
), prev AS (
  SELECT dataset, country, site, sum(amount) AS amount, sum(units) AS units, sum(hours) AS hours
  FROM allocation_facts WHERE period = '2025-11-01' GROUP BY ALL
), pc AS (
  SELECT c.dataset, c.country, c.site, CAST(CASE WHEN CAST(coalesce(c.amount, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(p.amount, 0) * 100 AS HUGEINT) = 0 THEN 0 WHEN CAST(coalesce(c.amount, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(p.amount, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(p.amount, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(c.amount, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(p.amount, 0) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(sign(CAST(coalesce(c.amount, 0) * 100 AS HUGEINT) - CAST(coalesce(p.amount, 0) * 100 AS HUGEINT)) * sign(CAST(coalesce(p.amount, 0) * 100 AS HUGEINT)) * ((20000 * abs(CAST(coalesce(c.amount, 0) * 100 AS HUGEINT) - CAST(coalesce(p.amount, 0) * 100 AS HUGEINT)) + abs(CAST(coalesce(p.amount, 0) * 100 AS HUGEINT))) // (2 * abs(CAST(coalesce(p.amount, 0) * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 END AS DECIMAL(22,2)) AS amount_pct, CAST(CASE WHEN CAST(coalesce(c.units, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(p.units, 0) * 100 AS HUGEINT) = 0 THEN 0 WHEN CAST(coalesce(c.units, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(p.units, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(p.units, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(c.units, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(p.units, 0) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(sign(CAST(coalesce(c.units, 0) * 100 AS HUGEINT) - CAST(coalesce(p.units, 0) * 100 AS HUGEINT)) * sign(CAST(coalesce(p.units, 0) * 100 AS HUGEINT)) * ((20000 * abs(CAST(coalesce(c.units, 0) * 100 AS HUGEINT) - CAST(coalesce(p.units, 0) * 100 AS HUGEINT)) + abs(CAST(coalesce(p.units, 0) * 100 AS HUGEINT))) // (2 * abs(CAST(coalesce(p.units, 0) * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 END AS DECIMAL(22,2)) AS units_pct, CAST(CASE WHEN CAST(coalesce(c.hours, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(p.hours, 0) * 100 AS HUGEINT) = 0 THEN 0 WHEN CAST(coalesce(c.hours, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(p.hours, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(p.hours, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(c.hours, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(p.hours, 0) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(sign(CAST(coalesce(c.hours, 0) * 100 AS HUGEINT) - CAST(coalesce(p.hours, 0) * 100 AS HUGEINT)) * sign(CAST(coalesce(p.hours, 0) * 100 AS HUGEINT)) * ((20000 * abs(CAST(coalesce(c.hours, 0) * 100 AS HUGEINT) - CAST(coalesce(p.hours, 0) * 100 AS HUGEINT)) + abs(CAST(coalesce(p.hours, 0) * 100 AS HUGEINT))) // (2 * abs(CAST(coalesce(p.hours, 0) * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 END AS DECIMAL(22,2)) AS hours_pct
  FROM cur c LEFT JOIN prev p ON c.dataset = p.dataset AND c.country = p.country AND c.site = p.site
), r AS (
  SELECT o.dataset, country_code,
         max(threshold) FILTER (WHERE metric_type = 'Cost') AS ct, max(threshold) FILTER (WHERE metric_type = 'Unit') AS ut,
         max(threshold) FILTER (WHERE metric_type = 'Hour') AS ht
  FROM threshold_rules t JOIN owners o ON t.pipeline = o.pipeline AND t.module = o.module GROUP BY o.dataset, country_code
)
SELECT pc.dataset, pc.country, count(*) AS groups,
       count(*) FILTER (WHERE coalesce(abs(amount_pct) > coalesce(ct, 15), false) OR coalesce(abs(units_pct) > coalesce(ut, 15), false)
                        OR coalesce(abs(hours_pct) > coalesce(ht, 15), false)) AS breaching_groups
FROM pc LEFT JOIN r ON pc.dataset = r.dataset AND pc.country = r.country_code
GROUP BY pc.dataset, pc.country
