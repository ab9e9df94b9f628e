-- Country and site groups that appeared or disappeared from one month to the next.
WITH p AS (SELECT DISTINCT dataset, country, site, (CAST(substr(period,1,4) AS INTEGER) * 12 + CAST(substr(period,6,2) AS INTEGER) - 1) AS idx FROM allocation_facts WHERE regexp_matches(period, '^[0-9]{4}-(0[1-9]|1[0-2])-01$')),
n AS (
  SELECT a.dataset, a.idx, a.country, a.site, 'new' AS change FROM p a
  WHERE a.idx BETWEEN 2024 * 12 + 1 AND 2025 * 12 + 11 AND NOT EXISTS (
    SELECT 1 FROM p b WHERE b.dataset = a.dataset AND b.idx = a.idx - 1
      AND b.country IS NOT DISTINCT FROM a.country AND b.site IS NOT DISTINCT FROM a.site)
  UNION ALL
  SELECT b.dataset, b.idx + 1, b.country, b.site, 'vanished' FROM p b
  WHERE b.idx + 1 BETWEEN 2024 * 12 + 1 AND 2025 * 12 + 11 AND NOT EXISTS (
    SELECT 1 FROM p a WHERE a.dataset = b.dataset AND a.idx = b.idx + 1
      AND a.country IS NOT DISTINCT FROM b.country AND a.site IS NOT DISTINCT FROM b.site)
)
SELECT dataset, printf('%04d-%02d-01', CAST(floor((idx) / 12) AS INTEGER), CAST((idx) % 12 + 1 AS INTEGER)) AS current_period, country, site, change FROM n
