-- Monthly verdicts under the rules in force then and under the newest rule file.
WITH owner(dataset, pipeline, module) AS (
  VALUES ('alloc_final', 'allocation', 'final_transform'), ('alloc_extract', 'allocation', 'extract'),
         ('fleet_actuals', 'fleet', 'actuals'), ('plan_forecast', 'planning', 'forecast')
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
), lines AS (
  SELECT file_name, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM rule_file_lines
  WHERE regexp_replace(line, '\r$', '') <> '' AND line NOT LIKE '#%'
), valid AS (
  SELECT file_name, nullif(f[1], '') AS pipeline, nullif(f[2], '') AS module, nullif(f[3], '') AS country_code,
         nullif(f[4], '') AS metric_type, max(TRY_CAST(nullif(f[5], '') AS DECIMAL(22, 2))) AS threshold
  FROM lines WHERE len(f) = 5 AND (f[5] = '' OR regexp_matches(f[5], '^[+-]?[0-9]+(\.[0-9]{1,2})?$')) GROUP BY ALL
), files AS (
  SELECT DISTINCT file_name, TRY_CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})\.tsv$', 1) AS DATE) AS from_date
  FROM rule_file_lines
), periods AS (
  SELECT DISTINCT period FROM allocation_facts WHERE regexp_matches(period, '^[0-9]{4}-(0[1-9]|1[0-2])-01$')
), in_force AS (
  SELECT period, max_by(file_name, (from_date, file_name)) AS source_file
  FROM periods JOIN files ON from_date <= period::DATE GROUP BY period
), verdicts AS (
  SELECT dataset, printf('%04d-%02d-01', idx // 12, idx % 12 + 1) AS period, country, site,
         bool_or(coalesce(abs(pct_change) > coalesce(t.threshold, 15), false)) AS breached_then,
         bool_or(coalesce(abs(pct_change) > coalesce(n.threshold, 15), false)) AS breached_now
  FROM changes JOIN owner USING (dataset)
  LEFT JOIN in_force i ON i.period = printf('%04d-%02d-01', idx // 12, idx % 12 + 1)
  LEFT JOIN valid t ON t.file_name = i.source_file AND t.pipeline = owner.pipeline AND t.module = owner.module
    AND t.country_code = country AND t.metric_type = changes.metric_type
  LEFT JOIN valid n ON n.file_name = (SELECT max_by(file_name, (from_date, file_name)) FROM files WHERE from_date IS NOT NULL)
    AND n.pipeline = owner.pipeline AND n.module = owner.module AND n.country_code = country AND n.metric_type = changes.metric_type
  GROUP BY ALL
)
SELECT * FROM verdicts WHERE breached_then OR breached_now
