-- Per (country, site): how often and when the monthly amount check breached.
WITH g AS (
  SELECT country, site, (CAST(substr(period,1,4) AS INTEGER) * 12 + CAST(substr(period,6,2) AS INTEGER) - 1) AS idx, coalesce(sum(amount), 0) AS amount
  FROM allocation_facts WHERE dataset = 'alloc_final' AND regexp_matches(period, '^[0-9]{4}-(0[1-9]|1[0-2])-01$') GROUP BY country, site, idx
), ch AS (
  SELECT a.country, a.site, a.idx, CAST(CASE WHEN CAST(coalesce(a.amount, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(b.amount, 0) * 100 AS HUGEINT) = 0 THEN 0 WHEN CAST(coalesce(a.amount, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(b.amount, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(b.amount, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(a.amount, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(b.amount, 0) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(sign(CAST(coalesce(a.amount, 0) * 100 AS HUGEINT) - CAST(coalesce(b.amount, 0) * 100 AS HUGEINT)) * sign(CAST(coalesce(b.amount, 0) * 100 AS HUGEINT)) * ((20000 * abs(CAST(coalesce(a.amount, 0) * 100 AS HUGEINT) - CAST(coalesce(b.amount, 0) * 100 AS HUGEINT)) + abs(CAST(coalesce(b.amount, 0) * 100 AS HUGEINT))) // (2 * abs(CAST(coalesce(b.amount, 0) * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 END AS DECIMAL(22,2)) AS pct
  FROM g a LEFT JOIN g b ON a.country = b.country AND a.site = b.site AND b.idx = a.idx - 1
  WHERE a.idx BETWEEN 2024 * 12 + 1 AND 2025 * 12 + 11
), r AS (
  SELECT country_code, max(threshold) AS t FROM threshold_rules
  WHERE pipeline = 'allocation' AND module = 'final_transform' AND metric_type = 'Cost' GROUP BY country_code
), br AS (
  SELECT ch.* FROM ch LEFT JOIN r ON ch.country = r.country_code WHERE abs(ch.pct) > coalesce(r.t, 15)
)
SELECT country, site, CAST(count(*) AS INTEGER) AS breaches, printf('%04d-%02d-01', CAST(floor((min(idx)) / 12) AS INTEGER), CAST((min(idx)) % 12 + 1 AS INTEGER)) AS first_breach, printf('%04d-%02d-01', CAST(floor((max(idx)) / 12) AS INTEGER), CAST((max(idx)) % 12 + 1 AS INTEGER)) AS last_breach
FROM br GROUP BY country, site
