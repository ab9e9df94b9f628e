-- Amounts by the month they arrived in, each restatement as a reversal and a new posting.
WITH versions AS (
  SELECT DISTINCT row_id, delivery_id, dataset, period, country, site, coalesce(amount, 0) AS amount, loaded_at FROM allocation_facts
), entries AS (
  SELECT dataset, period, country, site, date_trunc('month', loaded_at AT TIME ZONE 'UTC')::DATE AS posting_month, amount FROM versions
  UNION ALL
  SELECT old.dataset, old.period, old.country, old.site, posting_month, -old.amount FROM (
    SELECT date_trunc('month', loaded_at AT TIME ZONE 'UTC')::DATE AS posting_month,
           lag({'dataset': dataset, 'period': period, 'country': country, 'site': site, 'amount': amount})
             OVER (PARTITION BY row_id ORDER BY loaded_at, delivery_id) AS old
    FROM versions
  ) WHERE old IS NOT NULL
)
SELECT dataset, period, country, site, posting_month, count(*) AS entries, sum(amount)::DECIMAL(28, 2) AS amount
FROM entries GROUP BY ALL
