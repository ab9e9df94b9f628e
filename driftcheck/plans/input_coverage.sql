-- Rows behind the four data guards of the flagship run.
SELECT 'module_rules' AS check_name, count(*) AS row_count, count(*) > 0 AS passed
FROM threshold_rules WHERE pipeline = 'allocation' AND module = 'final_transform'
UNION ALL
SELECT 'metric_rules', count(*), count(*) > 0
FROM threshold_rules WHERE pipeline = 'allocation' AND module = 'final_transform' AND metric_type IN ('Cost', 'Unit', 'Hour')
UNION ALL
SELECT 'current_rows', count(*), count(*) > 0
FROM allocation_facts WHERE dataset = 'alloc_final' AND period = '2025-12-01'
UNION ALL
SELECT 'previous_rows', count(*), count(*) > 0
FROM allocation_facts WHERE dataset = 'alloc_final' AND period = '2025-11-01'
