-- Rules added, removed or changed between consecutive rule files.
WITH l AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM rule_file_lines
), f AS (
  SELECT *, string_split(t, chr(9)) AS parts FROM l WHERE t <> '' AND NOT starts_with(t, '#')
), c AS (
  SELECT *, CASE WHEN len(parts) <> 5 THEN 'field_count'
                 WHEN parts[5] <> '' AND NOT regexp_matches(parts[5], '^[+-]?[0-9]+(\.[0-9]{1,2})?$') THEN 'bad_threshold' END AS reason
  FROM f
), valid AS (
  SELECT file_name, line_no, nullif(parts[1], '') AS pipeline, nullif(parts[2], '') AS module,
         nullif(parts[3], '') AS country_code, nullif(parts[4], '') AS metric_type,
         CAST(nullif(parts[5], '') AS DECIMAL(22,2)) AS threshold
  FROM c WHERE reason IS NULL
), v AS (
  SELECT file_name, pipeline, module, country_code, metric_type, max(threshold) AS value FROM valid GROUP BY ALL
), files AS (
  SELECT file_name, lead(file_name) OVER (ORDER BY file_name) AS next_file FROM (SELECT DISTINCT file_name FROM rule_file_lines)
), pairs AS (SELECT file_name AS from_file, next_file AS to_file FROM files WHERE next_file IS NOT NULL),
o AS (SELECT p.from_file, p.to_file, v.* EXCLUDE (file_name) FROM pairs p JOIN v ON v.file_name = p.from_file),
n AS (SELECT p.from_file, p.to_file, v.* EXCLUDE (file_name) FROM pairs p JOIN v ON v.file_name = p.to_file),
j AS (
  SELECT coalesce(o.from_file, n.from_file) AS from_file, coalesce(o.to_file, n.to_file) AS to_file,
         coalesce(o.pipeline, n.pipeline) AS pipeline, coalesce(o.module, n.module) AS module,
         coalesce(o.country_code, n.country_code) AS country_code, coalesce(o.metric_type, n.metric_type) AS metric_type,
         o.value AS old_threshold, n.value AS new_threshold,
         CASE WHEN o.from_file IS NULL THEN 'added' WHEN n.from_file IS NULL THEN 'removed'
              WHEN o.value IS DISTINCT FROM n.value THEN 'changed' END AS change
  FROM o FULL OUTER JOIN n ON o.from_file = n.from_file AND o.pipeline IS NOT DISTINCT FROM n.pipeline
    AND o.module IS NOT DISTINCT FROM n.module AND o.country_code IS NOT DISTINCT FROM n.country_code
    AND o.metric_type IS NOT DISTINCT FROM n.metric_type
)
SELECT * FROM j WHERE change IS NOT NULL
