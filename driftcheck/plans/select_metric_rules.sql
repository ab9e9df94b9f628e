-- Cost and unit rules of the allocation pipeline's final transform.
SELECT * FROM threshold_rules
WHERE pipeline = 'allocation' AND module = 'final_transform' AND metric_type IN ('Cost', 'Unit')
