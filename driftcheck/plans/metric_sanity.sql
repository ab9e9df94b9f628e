-- Negatives, zeros, missing values and extremes per stored snapshot.
SELECT dataset, period,
       count(*) FILTER (WHERE amount < 0) AS negative_amount, count(*) FILTER (WHERE amount = 0) AS zero_amount,
       count(*) FILTER (WHERE amount IS NULL) AS null_amount, count(*) FILTER (WHERE units < 0) AS negative_units,
       min(amount) AS min_amount, max(amount) AS max_amount, max(hours) AS max_hours
FROM allocation_facts GROUP BY dataset, period
