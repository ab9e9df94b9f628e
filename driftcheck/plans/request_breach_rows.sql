-- Every breaching (group, metric) of every breached request.
WITH g AS (
  SELECT r.*,
         EXISTS (SELECT 1 FROM threshold_rules t WHERE t.pipeline = r.pipeline AND t.module = r.module) AS has_mod,
         EXISTS (SELECT 1 FROM threshold_rules t WHERE t.pipeline = r.pipeline AND t.module = r.module
                   AND list_contains(r.metric_types, t.metric_type)) AS has_typed,
         list_contains(r.dimensions, r.scope_column) AS scope_ok
  FROM validation_requests r
), rows AS (
  -- The queue's filter texts, each evaluated per fact row.
  SELECT r.request_id, CASE WHEN f.period = r.current_period THEN 0 ELSE 1 END AS side,
         list_transform(r.dimensions, lambda d: CASE d WHEN 'country' THEN f.country WHEN 'site' THEN f.site
                                                  WHEN 'product_line' THEN f.product_line WHEN 'cost_center' THEN f.cost_center END) AS dv,
         list_transform(r.metrics, lambda m: CAST(CASE m WHEN 'amount' THEN f.amount WHEN 'units' THEN f.units WHEN 'hours' THEN f.hours END AS DECIMAL(38,2))) AS mv
  FROM g r JOIN allocation_facts f ON f.dataset = r.dataset AND f.period IN (r.current_period, r.previous_period)
  WHERE r.has_mod AND r.has_typed AND r.scope_ok AND coalesce(CASE
    WHEN r.filter_condition IS NULL OR regexp_matches(r.filter_condition, '^\s*$') THEN true
    WHEN r.filter_condition = '1=2' THEN false
    WHEN r.filter_condition = 'amount > 0' THEN f.amount > 0
    WHEN r.filter_condition = 'cost_center LIKE ''CC-1%''' THEN f.cost_center LIKE 'CC-1%'
    WHEN r.filter_condition = 'country IN (''US'', ''DE'', ''JP'')' THEN f.country IN ('US', 'DE', 'JP')
    WHEN r.filter_condition = 'product_line <> ''internal''' THEN f.product_line <> 'internal'
    WHEN r.filter_condition = 'site IS NOT NULL' THEN f.site IS NOT NULL
    WHEN r.filter_condition = 'units >= 0 AND hours IS NOT NULL' THEN f.units >= 0 AND f.hours IS NOT NULL
  END, false)
), counts AS (
  SELECT request_id, count(*) FILTER (WHERE side = 0) AS c_rows, count(*) FILTER (WHERE side = 1) AS p_rows
  FROM rows GROUP BY request_id
), long AS (
  SELECT request_id, side, dv, unnest(range(1, len(mv) + 1)) AS pos, unnest(mv) AS v FROM rows
), sums AS (
  SELECT request_id, dv, pos, sum(v) FILTER (WHERE side = 0) AS c, sum(v) FILTER (WHERE side = 1) AS p,
         count(*) FILTER (WHERE side = 0) AS nc, count(*) FILTER (WHERE side = 1) AS np
  FROM long GROUP BY request_id, dv, pos
), limits AS (
  SELECT pipeline, module, country_code, metric_type, max(threshold) AS t FROM threshold_rules GROUP BY ALL
), checked AS (
  SELECT s.request_id, s.dv, r.metrics[s.pos] AS metric, r.metric_types[s.pos] AS metric_type,
         CAST(CASE WHEN CAST(coalesce(s.c, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(CASE WHEN s.np > 0 AND len(list_filter(s.dv, lambda x: x IS NULL)) = 0 THEN s.p END, 0) * 100 AS HUGEINT) = 0 THEN 0 WHEN CAST(coalesce(s.c, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(CASE WHEN s.np > 0 AND len(list_filter(s.dv, lambda x: x IS NULL)) = 0 THEN s.p END, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(CASE WHEN s.np > 0 AND len(list_filter(s.dv, lambda x: x IS NULL)) = 0 THEN s.p END, 0) * 100 AS HUGEINT) = 0 AND CAST(coalesce(s.c, 0) * 100 AS HUGEINT) > 0 THEN 100 WHEN CAST(coalesce(CASE WHEN s.np > 0 AND len(list_filter(s.dv, lambda x: x IS NULL)) = 0 THEN s.p END, 0) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(sign(CAST(coalesce(s.c, 0) * 100 AS HUGEINT) - CAST(coalesce(CASE WHEN s.np > 0 AND len(list_filter(s.dv, lambda x: x IS NULL)) = 0 THEN s.p END, 0) * 100 AS HUGEINT)) * sign(CAST(coalesce(CASE WHEN s.np > 0 AND len(list_filter(s.dv, lambda x: x IS NULL)) = 0 THEN s.p END, 0) * 100 AS HUGEINT)) * ((20000 * abs(CAST(coalesce(s.c, 0) * 100 AS HUGEINT) - CAST(coalesce(CASE WHEN s.np > 0 AND len(list_filter(s.dv, lambda x: x IS NULL)) = 0 THEN s.p END, 0) * 100 AS HUGEINT)) + abs(CAST(coalesce(CASE WHEN s.np > 0 AND len(list_filter(s.dv, lambda x: x IS NULL)) = 0 THEN s.p END, 0) * 100 AS HUGEINT))) // (2 * abs(CAST(coalesce(CASE WHEN s.np > 0 AND len(list_filter(s.dv, lambda x: x IS NULL)) = 0 THEN s.p END, 0) * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 END AS DECIMAL(22,2)) AS pct_change,
         CAST(coalesce(l.t, r.default_threshold) AS DECIMAL(22,2)) AS threshold
  FROM sums s JOIN g r USING (request_id)
  LEFT JOIN limits l ON l.pipeline = r.pipeline AND l.module = r.module AND l.metric_type = r.metric_types[s.pos]
                    AND l.country_code = s.dv[list_position(r.dimensions, r.scope_column)]
  WHERE s.nc > 0
), breaching AS (
  SELECT * FROM checked WHERE abs(pct_change) > threshold
), summary AS (
  SELECT r.request_id,
         CASE WHEN NOT r.has_mod THEN 'NO_MODULE_RULES' WHEN NOT r.has_typed THEN 'NO_METRIC_RULES'
              WHEN NOT r.scope_ok THEN 'SCOPE_NOT_A_DIMENSION' WHEN coalesce(c.c_rows, 0) = 0 THEN 'CURRENT_EMPTY'
              WHEN coalesce(c.p_rows, 0) = 0 THEN 'PREVIOUS_EMPTY'
              WHEN (SELECT count(*) FROM breaching b WHERE b.request_id = r.request_id) = 0 THEN 'PASSED'
              ELSE 'BREACHED' END AS status,
         CASE WHEN r.has_mod AND r.has_typed AND r.scope_ok THEN coalesce(c.c_rows, 0) END AS current_rows,
         CASE WHEN r.has_mod AND r.has_typed AND r.scope_ok AND coalesce(c.c_rows, 0) > 0 THEN coalesce(c.p_rows, 0) END AS previous_rows,
         (SELECT count(DISTINCT b.dv) FROM breaching b WHERE b.request_id = r.request_id) AS breaches
  FROM g r LEFT JOIN counts c USING (request_id)
)
SELECT b.request_id, b.dv AS dimension_values, b.metric, b.metric_type, b.pct_change, b.threshold
FROM breaching b JOIN summary s USING (request_id) WHERE s.status = 'BREACHED'
