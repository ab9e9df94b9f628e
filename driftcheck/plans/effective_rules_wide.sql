-- Effective thresholds of every pipeline, module and country in one wide table.
SELECT pipeline, module, country_code,
       max(threshold) FILTER (WHERE metric_type = 'Cost') AS cost_threshold,
       max(threshold) FILTER (WHERE metric_type = 'Unit') AS unit_threshold,
       max(threshold) FILTER (WHERE metric_type = 'Hour') AS hour_threshold,
       count(*) FILTER (WHERE metric_type IS NULL OR metric_type NOT IN ('Cost', 'Unit', 'Hour')) AS other_types
FROM threshold_rules WHERE pipeline IS NOT NULL AND module IS NOT NULL
GROUP BY pipeline, module, country_code
