-- Every raw country value of both fact tables with its canonical code.
WITH u AS (
  SELECT country AS raw, 1 AS f, 0 AS u FROM allocation_facts
  UNION ALL SELECT country, 0, 1 FROM compute_usage
), c AS (SELECT raw, sum(f) AS fact_rows, sum(u) AS usage_rows FROM u GROUP BY raw),
n AS (SELECT *, translate(regexp_replace(raw, '^\s+|\s+$', '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS normalized FROM c)
SELECT raw, normalized, normalized <> raw AS changed, CAST(fact_rows AS BIGINT) AS fact_rows, CAST(usage_rows AS BIGINT) AS usage_rows FROM n
