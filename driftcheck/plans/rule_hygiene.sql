-- Incomplete, untidy, unknown-type or repeated threshold rules.
WITH c AS (
  SELECT pipeline, module, country_code, metric_type, threshold, count(*) AS occurrences
  FROM threshold_rules GROUP BY ALL
), p AS (
  SELECT c.*, unnest([
    CASE WHEN pipeline IS NULL OR module IS NULL OR country_code IS NULL OR metric_type IS NULL THEN 'null_key' END,
    CASE WHEN threshold IS NULL THEN 'null_threshold' END,
    CASE WHEN coalesce(regexp_matches(pipeline, '^\s|\s$'), false) OR coalesce(regexp_matches(module, '^\s|\s$'), false)
           OR coalesce(regexp_matches(country_code, '^\s|\s$'), false) OR coalesce(regexp_matches(metric_type, '^\s|\s$'), false)
         THEN 'untrimmed' END,
    CASE WHEN metric_type IS NOT NULL AND metric_type NOT IN ('Cost', 'Unit', 'Hour') THEN 'unknown_type' END,
    CASE WHEN occurrences > 1 THEN 'repeated' END]) AS problem
  FROM c
)
SELECT pipeline, module, country_code, metric_type, threshold, problem, occurrences FROM p WHERE problem IS NOT NULL
