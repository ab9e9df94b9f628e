-- Malformed rule-file lines with the reason each was rejected.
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
)
SELECT file_name, line_no, line, reason FROM c WHERE reason IS NOT NULL
