-- Per country, the smallest whole-percent Cost threshold breached at most twice in the history.
WITH c AS (
  SELECT country, (CAST(substr(period,1,4) AS INTEGER) * 12 + CAST(substr(period,6,2) AS INTEGER) - 1) AS idx, coalesce(sum(amount), 0) AS amount
  FROM allocation_facts WHERE dataset = 'alloc_final' AND country IS NOT NULL AND regexp_matches(period, '^[0-9]{4}-(0[1-9]|1[0-2])-01$') GROUP BY country, idx
), keys AS (SELECT DISTINCT country FROM c),
grid AS (SELECT country, unnest(range(2024 * 12 + 1, 2025 * 12 + 12)) AS idx FROM keys),
p AS (
  SELECT g.country, CAST(CASE WHEN CAST(coalesce(a.amount, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(b.amount, 0) * 100 AS HUGEINT) = 0 THEN 0 WHEN CAST(coalesce(a.amount, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(b.amount, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(b.amount, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(a.amount, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(b.amount, 0) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(sign(CAST(coalesce(a.amount, 0) * 100 AS HUGEINT) - CAST(coalesce(b.amount, 0) * 100 AS HUGEINT)) * sign(CAST(coalesce(b.amount, 0) * 100 AS HUGEINT)) * ((20000 * abs(CAST(coalesce(a.amount, 0) * 100 AS HUGEINT) - CAST(coalesce(b.amount, 0) * 100 AS HUGEINT)) + abs(CAST(coalesce(b.amount, 0) * 100 AS HUGEINT))) // (2 * abs(CAST(coalesce(b.amount, 0) * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 END AS DECIMAL(22,2)) AS pct
  FROM grid g LEFT JOIN c a ON a.country = g.country AND a.idx = g.idx
              LEFT JOIN c b ON b.country = g.country AND b.idx = g.idx - 1
), ranked AS (
  SELECT country, pct, row_number() OVER (PARTITION BY country ORDER BY abs(pct) DESC NULLS LAST) AS rk FROM p
)
SELECT country, CAST(count(pct) AS INTEGER) AS pairs,
       CAST(coalesce(max(CASE WHEN rk = 3 THEN ceil(abs(pct)) END), 0) AS INTEGER) AS suggested_threshold
FROM ranked GROUP BY country
