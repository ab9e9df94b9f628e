-- Each site's share of its country's month-over-month amount change.
WITH s AS (
  SELECT country, site,
         coalesce(sum(amount) FILTER (WHERE period = '2025-12-01'), 0) - coalesce(sum(amount) FILTER (WHERE period = '2025-11-01'), 0) AS site_delta
  FROM allocation_facts WHERE dataset = 'alloc_final' AND period IN ('2025-12-01', '2025-11-01')
  GROUP BY country, site
), c AS (SELECT *, sum(site_delta) OVER (PARTITION BY country) AS country_delta FROM s)
SELECT country, site, CAST(site_delta AS DECIMAL(29,2)) AS site_delta, CAST(country_delta AS DECIMAL(29,2)) AS country_delta,
       CASE WHEN country_delta <> 0 THEN CAST(site_delta AS DOUBLE) / CAST(country_delta AS DOUBLE) END AS share
FROM c
