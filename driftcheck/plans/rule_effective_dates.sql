-- Thresholds of the latest rule file dated on or before each month.
WITH lines AS (
  SELECT file_name, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM rule_file_lines
  WHERE regexp_replace(line, '\r$', '') <> '' AND line NOT LIKE '#%'
), valid AS (
  SELECT file_name, nullif(f[1], '') AS pipeline, nullif(f[2], '') AS module, nullif(f[3], '') AS country_code,
         nullif(f[4], '') AS metric_type, max(TRY_CAST(nullif(f[5], '') AS DECIMAL(22, 2))) AS threshold
  FROM lines WHERE len(f) = 5 AND (f[5] = '' OR regexp_matches(f[5], '^[+-]?[0-9]+(\.[0-9]{1,2})?$')) GROUP BY ALL
), files AS (
  SELECT DISTINCT file_name, TRY_CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})\.tsv$', 1) AS DATE) AS from_date
  FROM rule_file_lines
), periods AS (
  SELECT DISTINCT period FROM allocation_facts WHERE regexp_matches(period, '^[0-9]{4}-(0[1-9]|1[0-2])-01$')
), in_force AS (
  SELECT period, max_by(file_name, (from_date, file_name)) AS source_file
  FROM periods JOIN files ON from_date <= period::DATE GROUP BY period
)
SELECT period, pipeline, module, country_code, metric_type, threshold, source_file
FROM in_force JOIN valid ON file_name = source_file
