-- Rule keys carrying several different thresholds.
SELECT pipeline, module, country_code, metric_type, count(*) AS rule_rows, count(DISTINCT threshold) AS distinct_thresholds,
       min(threshold) AS min_threshold, max(threshold) AS max_threshold
FROM threshold_rules GROUP BY pipeline, module, country_code, metric_type
HAVING count(DISTINCT threshold) >= 2
