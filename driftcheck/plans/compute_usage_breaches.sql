-- Threshold check of compute usage by country and fleet: cost, vCPU hours and instances.
WITH u AS (
  SELECT period, country, fleet, cost, round(CAST(vcpu_hours AS DECIMAL(38,12)), 2) AS vcpu_hours, instance_count
  FROM compute_usage WHERE period IN ('2025-12-01', '2025-11-01')
), cur AS (
  SELECT country, fleet, sum(cost) AS cost, sum(vcpu_hours) AS vcpu_hours, sum(instance_count) AS instance_count
  FROM u WHERE period = '2025-12-01' GROUP BY ALL
), prev AS (
  SELECT country, fleet, sum(cost) AS cost, sum(vcpu_hours) AS vcpu_hours, sum(instance_count) AS instance_count
  FROM u WHERE period = '2025-11-01' GROUP BY ALL
), pc AS (
  SELECT c.country, c.fleet, CAST(CASE WHEN CAST(coalesce(c.cost, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(p.cost, 0) * 100 AS HUGEINT) = 0 THEN 0 WHEN CAST(coalesce(c.cost, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(p.cost, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(p.cost, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(c.cost, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(p.cost, 0) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(sign(CAST(coalesce(c.cost, 0) * 100 AS HUGEINT) - CAST(coalesce(p.cost, 0) * 100 AS HUGEINT)) * sign(CAST(coalesce(p.cost, 0) * 100 AS HUGEINT)) * ((20000 * abs(CAST(coalesce(c.cost, 0) * 100 AS HUGEINT) - CAST(coalesce(p.cost, 0) * 100 AS HUGEINT)) + abs(CAST(coalesce(p.cost, 0) * 100 AS HUGEINT))) // (2 * abs(CAST(coalesce(p.cost, 0) * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 END AS DECIMAL(22,2)) AS cost_pct_change, CAST(CASE WHEN CAST(coalesce(c.vcpu_hours, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(p.vcpu_hours, 0) * 100 AS HUGEINT) = 0 THEN 0 WHEN CAST(coalesce(c.vcpu_hours, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(p.vcpu_hours, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(p.vcpu_hours, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(c.vcpu_hours, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(p.vcpu_hours, 0) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(sign(CAST(coalesce(c.vcpu_hours, 0) * 100 AS HUGEINT) - CAST(coalesce(p.vcpu_hours, 0) * 100 AS HUGEINT)) * sign(CAST(coalesce(p.vcpu_hours, 0) * 100 AS HUGEINT)) * ((20000 * abs(CAST(coalesce(c.vcpu_hours, 0) * 100 AS HUGEINT) - CAST(coalesce(p.vcpu_hours, 0) * 100 AS HUGEINT)) + abs(CAST(coalesce(p.vcpu_hours, 0) * 100 AS HUGEINT))) // (2 * abs(CAST(coalesce(p.vcpu_hours, 0) * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 END AS DECIMAL(22,2)) AS vcpu_hours_pct_change, CAST(CASE WHEN CAST(coalesce(c.instance_count, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(p.instance_count, 0) * 100 AS HUGEINT) = 0 THEN 0 WHEN CAST(coalesce(c.instance_count, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(p.instance_count, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(p.instance_count, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(c.instance_count, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(p.instance_count, 0) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(sign(CAST(coalesce(c.instance_count, 0) * 100 AS HUGEINT) - CAST(coalesce(p.instance_count, 0) * 100 AS HUGEINT)) * sign(CAST(coalesce(p.instance_count, 0) * 100 AS HUGEINT)) * ((20000 * abs(CAST(coalesce(c.instance_count, 0) * 100 AS HUGEINT) - CAST(coalesce(p.instance_count, 0) * 100 AS HUGEINT)) + abs(CAST(coalesce(p.instance_count, 0) * 100 AS HUGEINT))) // (2 * abs(CAST(coalesce(p.instance_count, 0) * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 END AS DECIMAL(22,2)) AS instance_count_pct_change FROM cur c LEFT JOIN prev p ON c.country = p.country AND c.fleet = p.fleet
), r AS (
  SELECT country_code, max(threshold) FILTER (WHERE metric_type = 'Cost') AS ct, max(threshold) FILTER (WHERE metric_type = 'Unit') AS ut,
         max(threshold) FILTER (WHERE metric_type = 'Hour') AS ht
  FROM threshold_rules WHERE pipeline = 'compute' AND module = 'usage' AND metric_type IN ('Cost', 'Unit', 'Hour') GROUP BY country_code
), k AS (
  SELECT pc.*, CAST(coalesce(ct, 15) AS DECIMAL(22,2)) AS cost_threshold, CAST(coalesce(ut, 15) AS DECIMAL(22,2)) AS unit_threshold,
         CAST(coalesce(ht, 15) AS DECIMAL(22,2)) AS hour_threshold
  FROM pc LEFT JOIN r ON pc.country = r.country_code
)
SELECT * FROM k
WHERE coalesce(abs(cost_pct_change) > cost_threshold, false) OR coalesce(abs(vcpu_hours_pct_change) > hour_threshold, false)
   OR coalesce(abs(instance_count_pct_change) > unit_threshold, false)
