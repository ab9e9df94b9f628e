-- One alert per delivered file that is no replacement, against last month's file.
WITH owner(dataset, pipeline, module) AS (
  VALUES ('alloc_final', 'allocation', 'final_transform'), ('alloc_extract', 'allocation', 'extract'),
         ('fleet_actuals', 'fleet', 'actuals'), ('plan_forecast', 'planning', 'forecast')
), own AS (
  SELECT *, substr(period, 1, 4)::INT * 12 + substr(period, 6, 2)::INT AS idx FROM snapshot_manifest WHERE status <> 'replacement'
), compared AS (
  SELECT c.delivery_id, c.dataset, c.period, c.file_path AS current_path,
         max_by(p.file_path, (p.delivered_at, p.delivery_id)) AS previous_path,
         max_by(p.delivery_id, (p.delivered_at, p.delivery_id)) AS previous_id
  FROM own c LEFT JOIN own p ON p.dataset = c.dataset AND p.idx = c.idx - 1 AND p.delivered_at <= c.delivered_at
  GROUP BY ALL
), sums AS (
  SELECT delivery_id, country, site, sum(amount) AS amount, sum(units) AS units, sum(hours) AS hours, count(*) AS rows
  FROM allocation_facts GROUP BY ALL
), cents AS (
  SELECT d.delivery_id, d.dataset, c.country, c.site, unnest(['Cost', 'Unit', 'Hour']) AS metric_type,
         (coalesce(unnest([c.amount, c.units, c.hours]), 0) * 100)::HUGEINT AS c,
         (coalesce(unnest([p.amount, p.units, p.hours]), 0) * 100)::HUGEINT AS p
  FROM compared d JOIN sums c USING (delivery_id)
  LEFT JOIN sums p ON p.delivery_id = d.previous_id AND p.country = c.country AND p.site = c.site
), changes AS (
  SELECT *, CASE WHEN c = 0 AND p = 0 THEN 0 WHEN c = 0 AND p > 0 OR p = 0 AND c > 0 THEN 100 WHEN p = 0 THEN NULL
         ELSE ((20000 * abs(c - p) + abs(p)) // (2 * abs(p)))::DECIMAL(30, 0) * 0.01 END AS size
  FROM cents
), limits AS (
  SELECT dataset, country_code, metric_type, max(threshold) AS threshold
  FROM threshold_rules JOIN owner USING (pipeline, module) GROUP BY ALL
), breaches AS (
  SELECT delivery_id, count(DISTINCT (country, site)) AS breach_count
  FROM changes c LEFT JOIN limits l ON l.dataset = c.dataset AND l.country_code = c.country AND l.metric_type = c.metric_type
  WHERE size > coalesce(l.threshold, 15) GROUP BY delivery_id
), counted AS (
  SELECT d.*, (SELECT count(*) FROM threshold_rules JOIN owner o USING (pipeline, module) WHERE o.dataset = d.dataset) AS rules,
         (SELECT coalesce(sum(rows), 0) FROM sums s WHERE s.delivery_id = d.delivery_id)::BIGINT AS c,
         (SELECT coalesce(sum(rows), 0) FROM sums s WHERE s.delivery_id = d.previous_id)::BIGINT AS p,
         coalesce(breach_count, 0) AS b
  FROM compared d LEFT JOIN breaches USING (delivery_id)
)
SELECT delivery_id, dataset, period, current_path, previous_path,
       CASE WHEN rules = 0 THEN 'NO_MODULE_RULES' WHEN c = 0 THEN 'CURRENT_EMPTY' WHEN p = 0 THEN 'PREVIOUS_EMPTY'
            WHEN b = 0 THEN 'PASSED' ELSE 'BREACHED' END AS status,
       CASE WHEN rules > 0 THEN c END AS current_rows, CASE WHEN rules > 0 AND c > 0 THEN p END AS previous_rows,
       CASE WHEN rules > 0 AND c > 0 AND p > 0 THEN b ELSE 0 END AS breach_count
FROM counted
