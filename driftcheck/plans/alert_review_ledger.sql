-- Every breach alert of all datasets and months with its latest verdict.
WITH owner(dataset, pipeline, module) AS (
  VALUES ('alloc_final', 'allocation', 'final_transform'), ('alloc_extract', 'allocation', 'extract'),          ('fleet_actuals', 'fleet', 'actuals'), ('plan_forecast', 'planning', 'forecast')
), sums AS (
  SELECT dataset, substr(period, 1, 4)::INT * 12 + substr(period, 6, 2)::INT - 1 AS idx, country, site,
         sum(amount) AS amount, sum(units) AS units, sum(hours) AS hours
  FROM allocation_facts
  WHERE regexp_matches(period, '^[0-9]{4}-(0[1-9]|1[0-2])-01$') AND dataset IN (SELECT dataset FROM owner)
  GROUP BY ALL
), cents AS (
  SELECT c.dataset, c.idx, c.country, c.site, unnest(['amount', 'units', 'hours']) AS metric,
         unnest(['Cost', 'Unit', 'Hour']) AS metric_type,
         (coalesce(unnest([c.amount, c.units, c.hours]), 0) * 100)::HUGEINT AS c,
         (coalesce(unnest([p.amount, p.units, p.hours]), 0) * 100)::HUGEINT AS p
  FROM sums c LEFT JOIN sums p ON p.dataset = c.dataset AND p.idx = c.idx - 1 AND p.country = c.country AND p.site = c.site
  WHERE EXISTS (SELECT 1 FROM sums m WHERE m.dataset = c.dataset AND m.idx = c.idx - 1)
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
), latest AS (
  SELECT dataset, current_period, country, site, metric, count(*) AS reviews,
         max_by({'v': verdict, 'i': is_issue}, (reviewed_at, review_id)) FILTER (verdict IS NOT NULL) AS best
  FROM alert_reviews GROUP BY ALL
), ledger AS (
  SELECT a.dataset, printf('%04d-%02d-01', a.idx // 12, a.idx % 12 + 1) AS period, a.country, a.site, a.metric, pct_change, threshold,
         coalesce(reviews, 0) AS reviews, best.v AS verdict, best.i AS is_issue
  FROM alerts a LEFT JOIN latest r ON r.dataset = a.dataset AND r.current_period = printf('%04d-%02d-01', a.idx // 12, a.idx % 12 + 1)
    AND r.country = a.country AND r.site IS NOT DISTINCT FROM a.site AND r.metric = a.metric
)
SELECT * FROM ledger
