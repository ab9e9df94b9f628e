-- Totals per dataset, period and country over rows loaded at most 60 days after their period closed.
SELECT dataset, period, country, count(*) AS rows, sum(amount) AS amount
FROM allocation_facts
WHERE regexp_matches(period, '^[0-9]{4}-(0[1-9]|1[0-2])-01$')
  AND epoch_us(loaded_at) <= epoch_us(make_timestamptz(CAST(substr(period, 1, 4) AS INTEGER), CAST(substr(period, 6, 2) AS INTEGER), 1, 0, 0, 0, 'UTC') + INTERVAL 1 MONTH) + 60 * 86400000000
GROUP BY dataset, period, country
