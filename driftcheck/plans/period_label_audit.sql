-- Malformed period labels and the label each most likely means.
SELECT period, count(*) AS rows,
       CASE WHEN regexp_matches(period, '^[0-9]{4}/(0[1-9]|1[0-2])/01$') THEN replace(period, '/', '-')
            WHEN regexp_matches(period, '^[0-9]{4}-(0[1-9]|1[0-2])$') THEN period || '-01' END AS repaired_period
FROM allocation_facts WHERE period IS NULL OR NOT regexp_matches(period, '^[0-9]{4}-(0[1-9]|1[0-2])-01$')
GROUP BY period
