-- Per-country thresholds with every gap filled by the default 15.
WITH rules AS (
  SELECT country_code,
         max(CASE WHEN metric_type = 'Cost' THEN threshold END) AS cost_threshold,
         max(CASE WHEN metric_type = 'Unit' THEN threshold END) AS unit_threshold,
         max(CASE WHEN metric_type = 'Hour' THEN threshold END) AS hour_threshold
  FROM threshold_rules
  WHERE pipeline = 'allocation' AND module = 'final_transform' AND metric_type IN ('Cost', 'Unit', 'Hour')
  GROUP BY country_code
)
SELECT country_code AS country, CAST(coalesce(cost_threshold, 15) AS DECIMAL(22,2)) AS cost_threshold,
       CAST(coalesce(unit_threshold, 15) AS DECIMAL(22,2)) AS unit_threshold,
       CAST(coalesce(hour_threshold, 15) AS DECIMAL(22,2)) AS hour_threshold
FROM rules
