-- Rows loaded more than 15 days after their period closed.
WITH t AS (
  SELECT dataset, period, amount, epoch_us(loaded_at) - epoch_us((make_timestamptz(CAST(substr(period,1,4) AS INTEGER), CAST(substr(period,6,2) AS INTEGER), 1, 0, 0, 0, 'UTC') + INTERVAL 1 MONTH)) AS late_us
  FROM allocation_facts WHERE regexp_matches(period, '^[0-9]{4}-(0[1-9]|1[0-2])-01$')
)
SELECT dataset, period, count(*) AS late_rows, sum(amount) AS late_amount,
       CAST(max(floor(late_us / 86400000000)) AS INTEGER) AS max_days_late
FROM t WHERE late_us > 15 * 86400000000
GROUP BY dataset, period
