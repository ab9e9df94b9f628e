-- Groups that would breach under each uniform threshold from 5 to 50 percent.
WITH cur AS (
  SELECT country, site, sum(amount) AS amount, sum(units) AS units, sum(hours) AS hours
  FROM allocation_facts WHERE dataset = 'alloc_final' AND period = '2025-12-01' GROUP BY ALL
), prev AS (
  SELECT country, site, sum(amount) AS amount, sum(units) AS units, sum(hours) AS hours
  FROM allocation_facts WHERE dataset = 'alloc_final' AND period = '2025-11-01' GROUP BY ALL
), pc AS (
  SELECT CAST(CASE WHEN CAST(coalesce(c.amount, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(p.amount, 0) * 100 AS HUGEINT) = 0 THEN 0 WHEN CAST(coalesce(c.amount, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(p.amount, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(p.amount, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(c.amount, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(p.amount, 0) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(sign(CAST(coalesce(c.amount, 0) * 100 AS HUGEINT) - CAST(coalesce(p.amount, 0) * 100 AS HUGEINT)) * sign(CAST(coalesce(p.amount, 0) * 100 AS HUGEINT)) * ((20000 * abs(CAST(coalesce(c.amount, 0) * 100 AS HUGEINT) - CAST(coalesce(p.amount, 0) * 100 AS HUGEINT)) + abs(CAST(coalesce(p.amount, 0) * 100 AS HUGEINT))) // (2 * abs(CAST(coalesce(p.amount, 0) * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 END AS DECIMAL(22,2)) AS amount_pct, CAST(CASE WHEN CAST(coalesce(c.units, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(p.units, 0) * 100 AS HUGEINT) = 0 THEN 0 WHEN CAST(coalesce(c.units, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(p.units, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(p.units, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(c.units, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(p.units, 0) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(sign(CAST(coalesce(c.units, 0) * 100 AS HUGEINT) - CAST(coalesce(p.units, 0) * 100 AS HUGEINT)) * sign(CAST(coalesce(p.units, 0) * 100 AS HUGEINT)) * ((20000 * abs(CAST(coalesce(c.units, 0) * 100 AS HUGEINT) - CAST(coalesce(p.units, 0) * 100 AS HUGEINT)) + abs(CAST(coalesce(p.units, 0) * 100 AS HUGEINT))) // (2 * abs(CAST(coalesce(p.units, 0) * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 END AS DECIMAL(22,2)) AS units_pct, CAST(CASE WHEN CAST(coalesce(c.hours, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(p.hours, 0) * 100 AS HUGEINT) = 0 THEN 0 WHEN CAST(coalesce(c.hours, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(p.hours, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(p.hours, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(c.hours, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(p.hours, 0) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(sign(CAST(coalesce(c.hours, 0) * 100 AS HUGEINT) - CAST(coalesce(p.hours, 0) * 100 AS HUGEINT)) * sign(CAST(coalesce(p.hours, 0) * 100 AS HUGEINT)) * ((20000 * abs(CAST(coalesce(c.hours, 0) * 100 AS HUGEINT) - CAST(coalesce(p.hours, 0) * 100 AS HUGEINT)) + abs(CAST(coalesce(p.hours, 0) * 100 AS HUGEINT))) // (2 * abs(CAST(coalesce(p.hours, 0) * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 END AS DECIMAL(22,2)) AS hours_pct FROM cur c LEFT JOIN prev p ON c.country = p.country AND c.site = p.site
)
SELECT CAST(t AS INTEGER) AS threshold,
       (SELECT count(*) FROM pc WHERE coalesce(abs(amount_pct) > t, false) OR coalesce(abs(units_pct) > t, false)
                                 OR coalesce(abs(hours_pct) > t, false)) AS breaching_groups
FROM range(5, 55, 5) AS g(t)
