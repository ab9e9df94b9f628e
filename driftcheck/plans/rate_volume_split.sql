-- Monthly change of each group's amount, split into volume and rate.
WITH sums AS (
  SELECT dataset, substr(period, 1, 4)::INT * 12 + substr(period, 6, 2)::INT - 1 AS idx, country, site,
         sum(amount) AS amount, sum(units) AS units, sum(hours) AS hours
  FROM allocation_facts
  WHERE regexp_matches(period, '^[0-9]{4}-(0[1-9]|1[0-2])-01$')
  GROUP BY ALL
), sides AS (
  SELECT dataset, idx, country, site, amount AS a, units AS u, NULL AS pa, NULL AS pu FROM sums
  UNION ALL SELECT dataset, idx + 1, country, site, NULL, NULL, amount, units FROM sums
), groups AS (
  SELECT dataset, idx, country, site, (coalesce(sum(a), 0) * 100)::HUGEINT AS a, (coalesce(sum(u), 0) * 100)::HUGEINT AS u,
         (coalesce(sum(pa), 0) * 100)::HUGEINT AS pa, (coalesce(sum(pu), 0) * 100)::HUGEINT AS pu
  FROM sides s
  WHERE EXISTS (SELECT 1 FROM sums m WHERE m.dataset = s.dataset AND m.idx = s.idx)
    AND EXISTS (SELECT 1 FROM sums m WHERE m.dataset = s.dataset AND m.idx = s.idx - 1)
  GROUP BY ALL
), effects AS (
  SELECT *, CASE WHEN u > 0 AND pu > 0 THEN sign((u - pu) * pa) * ((2 * abs((u - pu) * pa) + pu) // (2 * pu)) END AS volume FROM groups
)
SELECT dataset, printf('%04d-%02d-01', idx // 12, idx % 12 + 1) AS period, country, site, ((a - pa)::DECIMAL(30, 0) * 0.01)::DECIMAL(29, 2) AS amount_change,
       (volume::DECIMAL(30, 0) * 0.01)::DECIMAL(38, 2) AS volume_effect, ((a - pa - volume)::DECIMAL(30, 0) * 0.01)::DECIMAL(38, 2) AS rate_effect
FROM effects
