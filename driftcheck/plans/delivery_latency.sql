-- Hours from period close to delivery, per dataset and delivery status.
WITH t AS (
  SELECT dataset, status,
         CASE WHEN regexp_matches(period, '^[0-9]{4}-(0[1-9]|1[0-2])-01$') THEN (epoch_us(delivered_at) - epoch_us((make_timestamptz(CAST(substr(period,1,4) AS INTEGER), CAST(substr(period,6,2) AS INTEGER), 1, 0, 0, 0, 'UTC') + INTERVAL 1 MONTH))) / 3600000000.0 END AS lag
  FROM snapshot_manifest
)
SELECT dataset, status, count(*) AS deliveries, avg(lag) AS mean_lag_hours, min(lag) AS min_lag_hours, max(lag) AS max_lag_hours
FROM t GROUP BY dataset, status
