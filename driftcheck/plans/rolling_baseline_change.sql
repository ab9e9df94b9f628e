-- Each month per dataset and country against the mean of its three preceding months.
WITH m AS (
  SELECT dataset, country, (CAST(substr(period,1,4) AS INTEGER) * 12 + CAST(substr(period,6,2) AS INTEGER) - 1) AS idx, coalesce(sum(amount), 0) AS amount
  FROM allocation_facts WHERE regexp_matches(period, '^[0-9]{4}-(0[1-9]|1[0-2])-01$') GROUP BY dataset, country, idx
), keys AS (SELECT DISTINCT dataset, country FROM m),
grid AS (SELECT dataset, country, unnest(range(2024 * 12 + 3, 2025 * 12 + 12)) AS idx FROM keys),
v AS (
  SELECT g.dataset, g.country, g.idx,
         coalesce((SELECT sum(amount) FROM m WHERE m.dataset = g.dataset AND m.country IS NOT DISTINCT FROM g.country AND m.idx = g.idx), 0) AS amount,
         coalesce((SELECT sum(amount) FROM m WHERE m.dataset = g.dataset AND m.country IS NOT DISTINCT FROM g.country AND m.idx BETWEEN g.idx - 3 AND g.idx - 1), 0) AS base_sum,
         (SELECT count(*) FROM m WHERE m.dataset = g.dataset AND m.country IS NOT DISTINCT FROM g.country AND m.idx BETWEEN g.idx - 3 AND g.idx) AS present
  FROM grid g
), b AS (
  SELECT *, CAST(round(CAST(base_sum AS DECIMAL(38,2)) * 100 / 3) / 100 AS DECIMAL(28,2)) AS baseline FROM v WHERE present > 0
)
SELECT dataset, country, printf('%04d-%02d-01', CAST(floor((idx) / 12) AS INTEGER), CAST((idx) % 12 + 1 AS INTEGER)) AS period, CAST(amount AS DECIMAL(28,2)) AS amount, baseline, CAST(CASE WHEN CAST(coalesce(amount, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(baseline, 0) * 100 AS HUGEINT) = 0 THEN 0 WHEN CAST(coalesce(amount, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(baseline, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(baseline, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(amount, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(baseline, 0) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(sign(CAST(coalesce(amount, 0) * 100 AS HUGEINT) - CAST(coalesce(baseline, 0) * 100 AS HUGEINT)) * sign(CAST(coalesce(baseline, 0) * 100 AS HUGEINT)) * ((20000 * abs(CAST(coalesce(amount, 0) * 100 AS HUGEINT) - CAST(coalesce(baseline, 0) * 100 AS HUGEINT)) + abs(CAST(coalesce(baseline, 0) * 100 AS HUGEINT))) // (2 * abs(CAST(coalesce(baseline, 0) * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 END AS DECIMAL(22,2)) AS pct_change
FROM b
