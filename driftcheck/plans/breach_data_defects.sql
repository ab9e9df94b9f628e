-- Breaching groups, and which repair of the stored rows makes each alert go away.
WITH owner(dataset, pipeline, module) AS (
  VALUES ('alloc_final', 'allocation', 'final_transform'), ('alloc_extract', 'allocation', 'extract'),
         ('fleet_actuals', 'fleet', 'actuals'), ('plan_forecast', 'planning', 'forecast')
), copies AS (
  SELECT DISTINCT * FROM allocation_facts
), latest AS (
  SELECT * FROM copies QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC, delivery_id DESC) = 1
), kept AS (
  SELECT 'stored' AS state, * FROM allocation_facts UNION ALL SELECT 'repeats', * FROM copies UNION ALL SELECT 'versions', * FROM latest
  UNION ALL SELECT 'spelling', * REPLACE (upper(trim(country)) AS country) FROM allocation_facts
  UNION ALL SELECT 'all', * REPLACE (upper(trim(country)) AS country) FROM latest
), sums AS (
  SELECT state, dataset, substr(period, 1, 4)::INT * 12 + substr(period, 6, 2)::INT - 1 AS idx, country, site,
         sum(amount) AS amount, sum(units) AS units, sum(hours) AS hours
  FROM kept
  WHERE regexp_matches(period, '^[0-9]{4}-(0[1-9]|1[0-2])-01$') AND dataset IN (SELECT dataset FROM owner)
  GROUP BY ALL
), cents AS (
  SELECT c.state, c.dataset, c.idx, c.country, c.site, unnest(['amount', 'units', 'hours']) AS metric,
         unnest(['Cost', 'Unit', 'Hour']) AS metric_type,
         (coalesce(unnest([c.amount, c.units, c.hours]), 0) * 100)::HUGEINT AS c,
         (coalesce(unnest([p.amount, p.units, p.hours]), 0) * 100)::HUGEINT AS p
  FROM sums c LEFT JOIN sums p ON p.dataset = c.dataset AND p.state = c.state AND p.idx = c.idx - 1 AND p.country = c.country AND p.site = c.site
  WHERE EXISTS (SELECT 1 FROM sums m WHERE m.dataset = c.dataset AND m.state = 'stored' AND m.idx = c.idx - 1)
), changes AS (
  SELECT * EXCLUDE (c, p), (CASE WHEN c = 0 AND p = 0 THEN 0 WHEN c = 0 AND p > 0 OR p = 0 AND c > 0 THEN 100
         WHEN p = 0 THEN NULL
         ELSE (sign(c - p) * sign(p) * ((20000 * abs(c - p) + abs(p)) // (2 * abs(p))))::DECIMAL(30, 0) * 0.01
    END)::DECIMAL(22, 2) AS pct_change
  FROM cents
), limits AS (
  SELECT dataset, country_code, metric_type, max(threshold) AS threshold
  FROM threshold_rules JOIN owner USING (pipeline, module) GROUP BY ALL
), alerts AS (
  SELECT c.*, coalesce(l.threshold, 15)::DECIMAL(22, 2) AS threshold
  FROM changes c LEFT JOIN limits l ON l.dataset = c.dataset AND l.country_code = c.country AND l.metric_type = c.metric_type
  WHERE abs(pct_change) > coalesce(l.threshold, 15)
)
, breaches AS (SELECT DISTINCT state, dataset, idx, country, site FROM alerts)
SELECT dataset, printf('%04d-%02d-01', idx // 12, idx % 12 + 1) AS period, country, site,
       NOT EXISTS (SELECT 1 FROM breaches r WHERE r.state = 'repeats' AND r.dataset = b.dataset AND r.idx = b.idx
                   AND r.country IS NOT DISTINCT FROM b.country AND r.site IS NOT DISTINCT FROM b.site) AS cleared_by_repeats,
       NOT EXISTS (SELECT 1 FROM breaches r WHERE r.state = 'versions' AND r.dataset = b.dataset AND r.idx = b.idx
                   AND r.country IS NOT DISTINCT FROM b.country AND r.site IS NOT DISTINCT FROM b.site) AS cleared_by_versions,
       NOT EXISTS (SELECT 1 FROM breaches r WHERE r.state = 'spelling' AND r.dataset = b.dataset AND r.idx = b.idx
                   AND r.country IS NOT DISTINCT FROM upper(trim(b.country)) AND r.site IS NOT DISTINCT FROM b.site) AS cleared_by_spelling,
       NOT EXISTS (SELECT 1 FROM breaches r WHERE r.state = 'all' AND r.dataset = b.dataset AND r.idx = b.idx
                   AND r.country IS NOT DISTINCT FROM upper(trim(b.country)) AND r.site IS NOT DISTINCT FROM b.site) AS cleared_by_all
FROM breaches b WHERE state = 'stored'
