-- Monthly amount per dataset and country with the change from the month before.
WITH m AS (
  SELECT dataset, country, (CAST(substr(period,1,4) AS INTEGER) * 12 + CAST(substr(period,6,2) AS INTEGER) - 1) AS idx, coalesce(sum(amount), 0) AS amount
  FROM allocation_facts WHERE regexp_matches(period, '^[0-9]{4}-(0[1-9]|1[0-2])-01$') GROUP BY dataset, country, idx
)
SELECT a.dataset, a.country, printf('%04d-%02d-01', CAST(floor((a.idx) / 12) AS INTEGER), CAST((a.idx) % 12 + 1 AS INTEGER)) AS period, CAST(a.amount AS DECIMAL(28,2)) AS amount,
       CAST(CASE WHEN a.idx = 2024 * 12 THEN NULL ELSE coalesce(b.amount, 0) END AS DECIMAL(28,2)) AS previous_amount,
       CASE WHEN a.idx = 2024 * 12 THEN NULL ELSE CAST(CASE WHEN CAST(coalesce(a.amount, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(b.amount, 0) * 100 AS HUGEINT) = 0 THEN 0 WHEN CAST(coalesce(a.amount, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(b.amount, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(b.amount, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(a.amount, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(b.amount, 0) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(sign(CAST(coalesce(a.amount, 0) * 100 AS HUGEINT) - CAST(coalesce(b.amount, 0) * 100 AS HUGEINT)) * sign(CAST(coalesce(b.amount, 0) * 100 AS HUGEINT)) * ((20000 * abs(CAST(coalesce(a.amount, 0) * 100 AS HUGEINT) - CAST(coalesce(b.amount, 0) * 100 AS HUGEINT)) + abs(CAST(coalesce(b.amount, 0) * 100 AS HUGEINT))) // (2 * abs(CAST(coalesce(b.amount, 0) * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 END AS DECIMAL(22,2)) END AS pct_change
FROM m a LEFT JOIN m b ON a.dataset = b.dataset AND a.country IS NOT DISTINCT FROM b.country AND b.idx = a.idx - 1
