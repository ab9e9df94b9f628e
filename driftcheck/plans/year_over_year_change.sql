-- Each 2025 month per dataset and country against the same month of 2024.
WITH m AS (
  SELECT dataset, country, (CAST(substr(period,1,4) AS INTEGER) * 12 + CAST(substr(period,6,2) AS INTEGER) - 1) AS idx, coalesce(sum(amount), 0) AS amount
  FROM allocation_facts WHERE regexp_matches(period, '^[0-9]{4}-(0[1-9]|1[0-2])-01$') GROUP BY dataset, country, idx
), y AS (SELECT * FROM m WHERE idx BETWEEN 2025 * 12 AND 2025 * 12 + 11),
     x AS (SELECT * FROM m WHERE idx BETWEEN 2024 * 12 AND 2024 * 12 + 11),
     j AS (
  SELECT coalesce(y.dataset, x.dataset) AS dataset, coalesce(y.country, x.country) AS country,
         coalesce(y.idx, x.idx + 12) AS idx, coalesce(y.amount, 0) AS amount, coalesce(x.amount, 0) AS before
  FROM y FULL OUTER JOIN x ON y.dataset = x.dataset AND y.country IS NOT DISTINCT FROM x.country AND y.idx = x.idx + 12
)
SELECT dataset, country, printf('%04d-%02d-01', CAST(floor((idx) / 12) AS INTEGER), CAST((idx) % 12 + 1 AS INTEGER)) AS period, CAST(amount AS DECIMAL(28,2)) AS amount,
       CAST(before AS DECIMAL(28,2)) AS amount_year_before, CAST(CASE WHEN CAST(coalesce(amount, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(before, 0) * 100 AS HUGEINT) = 0 THEN 0 WHEN CAST(coalesce(amount, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(before, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(before, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(amount, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(before, 0) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(sign(CAST(coalesce(amount, 0) * 100 AS HUGEINT) - CAST(coalesce(before, 0) * 100 AS HUGEINT)) * sign(CAST(coalesce(before, 0) * 100 AS HUGEINT)) * ((20000 * abs(CAST(coalesce(amount, 0) * 100 AS HUGEINT) - CAST(coalesce(before, 0) * 100 AS HUGEINT)) + abs(CAST(coalesce(before, 0) * 100 AS HUGEINT))) // (2 * abs(CAST(coalesce(before, 0) * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 END AS DECIMAL(22,2)) AS pct_change
FROM j
