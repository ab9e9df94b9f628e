-- Countries with data but no usable rule of the dataset's owner, per metric type.
WITH owners(dataset, pipeline, module) AS (
  VALUES ('alloc_final', 'allocation', 'final_transform'), ('alloc_extract', 'allocation', 'extract'),
         ('fleet_actuals', 'fleet', 'actuals'), ('plan_forecast', 'planning', 'forecast')
), present AS (
  SELECT dataset, country, count(*) AS fact_rows FROM allocation_facts WHERE country IS NOT NULL GROUP BY dataset, country
), wanted AS (
  SELECT p.dataset, o.pipeline, o.module, p.country, unnest(['Cost', 'Unit', 'Hour']) AS metric_type, p.fact_rows
  FROM present p JOIN owners o USING (dataset)
)
SELECT w.dataset, w.country, w.metric_type, w.fact_rows FROM wanted w
WHERE NOT EXISTS (
  SELECT 1 FROM threshold_rules r
  WHERE r.pipeline = w.pipeline AND r.module = w.module AND r.country_code = w.country
    AND r.metric_type = w.metric_type AND r.threshold IS NOT NULL)
