-- Monthly compute totals per country and fleet, each usage id once.
WITH u AS (SELECT DISTINCT * FROM compute_usage)
SELECT period, country, fleet, count(DISTINCT usage_id) AS usage_rows, sum(cost) AS cost, CAST(sum(CAST(vcpu_hours AS DECIMAL(38,12))) AS DOUBLE) AS vcpu_hours
FROM u GROUP BY period, country, fleet
