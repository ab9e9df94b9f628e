-- Sums of the December 2025 final-allocation snapshot per (country, site).
SELECT country, site, sum(amount) AS amount_current, sum(units) AS units_current,
       sum(hours) AS hours_current, count(*) AS row_count
FROM allocation_facts WHERE dataset = 'alloc_final' AND period = '2025-12-01'
GROUP BY country, site
