-- Cost and vCPU hours per resource tag and month, each row once per distinct tag.
WITH t AS (
  SELECT unnest(CASE WHEN len(tags) > 0 THEN list_distinct(tags) ELSE [NULL] END) AS tag, period, cost, vcpu_hours
  FROM compute_usage
)
SELECT tag, period, count(*) AS rows, sum(cost) AS cost, CAST(sum(CAST(vcpu_hours AS DECIMAL(38,12))) AS DOUBLE) AS vcpu_hours FROM t GROUP BY tag, period
