-- Current group sums next to the matching previous group's sums (NULL keys never match).
WITH cur AS (
  SELECT country, site, sum(amount) AS amount, sum(units) AS units, sum(hours) AS hours, count(*) AS n
  FROM allocation_facts WHERE dataset = 'alloc_final' AND period = '2025-12-01' GROUP BY country, site
), prev AS (
  SELECT country, site, sum(amount) AS amount, sum(units) AS units, sum(hours) AS hours, count(*) AS n
  FROM allocation_facts WHERE dataset = 'alloc_final' AND period = '2025-11-01' GROUP BY country, site
), aligned AS (
  SELECT c.country, c.site,
         c.amount AS amount_current, c.units AS units_current, c.hours AS hours_current,
         p.amount AS amount_previous, p.units AS units_previous, p.hours AS hours_previous
  FROM cur c LEFT JOIN prev p ON c.country = p.country AND c.site = p.site
)
SELECT country, site, amount_current, units_current, hours_current,
       amount_previous, units_previous, hours_previous
FROM aligned
