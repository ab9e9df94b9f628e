-- Problems of every queued request, in a fixed order.
WITH g AS (
  SELECT r.*,
         EXISTS (SELECT 1 FROM threshold_rules t WHERE t.pipeline = r.pipeline AND t.module = r.module) AS has_mod,
         EXISTS (SELECT 1 FROM threshold_rules t WHERE t.pipeline = r.pipeline AND t.module = r.module
                   AND list_contains(r.metric_types, t.metric_type)) AS has_typed
  FROM validation_requests r
)
SELECT request_id, list_filter([
    CASE WHEN NOT has_mod THEN 'no_module_rules' END,
    CASE WHEN has_mod AND NOT has_typed THEN 'no_metric_rules' END,
    CASE WHEN NOT coalesce(list_contains(dimensions, scope_column), false) THEN 'scope_not_dimension' END,
    CASE WHEN len(metrics) <> len(metric_types) THEN 'type_count' END,
    CASE WHEN len(list_filter(metric_types, lambda t: t IS NULL OR t NOT IN ('Cost', 'Unit', 'Hour'))) > 0 THEN 'unknown_type' END,
    CASE WHEN len(list_filter(dimensions || metrics, lambda c: c IS NULL OR c NOT IN ('row_id', 'delivery_id', 'dataset', 'period',
         'country', 'site', 'cost_center', 'product_line', 'amount', 'units', 'hours', 'loaded_at', 'memo'))) > 0 THEN 'unknown_column' END,
    CASE WHEN filter_condition IS NULL OR regexp_matches(filter_condition, '^\s*$') THEN 'blank_filter' END,
    CASE WHEN EXISTS (
      SELECT 1 FROM validation_requests o
      WHERE o.requested_at < g.requested_at AND o.pipeline IS NOT DISTINCT FROM g.pipeline AND o.module IS NOT DISTINCT FROM g.module
        AND o.dataset IS NOT DISTINCT FROM g.dataset AND o.dimensions IS NOT DISTINCT FROM g.dimensions
        AND o.metrics IS NOT DISTINCT FROM g.metrics AND o.metric_types IS NOT DISTINCT FROM g.metric_types
        AND o.scope_column IS NOT DISTINCT FROM g.scope_column AND o.filter_condition IS NOT DISTINCT FROM g.filter_condition
        AND o.default_threshold IS NOT DISTINCT FROM g.default_threshold AND o.current_period IS NOT DISTINCT FROM g.current_period
        AND o.previous_period IS NOT DISTINCT FROM g.previous_period) THEN 'resubmitted' END
  ], lambda p: p IS NOT NULL) AS problems
FROM g
