-- Amounts booked to sites in periods starting after the site closed.
SELECT f.dataset, f.site, f.period, count(*) AS rows, sum(f.amount) AS amount, any_value(s.closed_on) AS closed_on
FROM allocation_facts f JOIN sites s ON f.site = s.site
WHERE regexp_matches(f.period, '^[0-9]{4}-(0[1-9]|1[0-2])-01$') AND s.closed_on IS NOT NULL AND s.closed_on < CAST(f.period AS DATE)
GROUP BY f.dataset, f.site, f.period
