-- Final against extract allocation per period and country, flagging gaps over 1%.
WITH s AS (
  SELECT period, country,
         coalesce(sum(amount) FILTER (WHERE dataset = 'alloc_final'), 0) AS final_amount,
         coalesce(sum(amount) FILTER (WHERE dataset = 'alloc_extract'), 0) AS extract_amount
  FROM allocation_facts WHERE regexp_matches(period, '^[0-9]{4}-(0[1-9]|1[0-2])-01$') AND dataset IN ('alloc_final', 'alloc_extract')
  GROUP BY period, country
)
SELECT period, country, final_amount, extract_amount, final_amount - extract_amount AS difference,
       abs(final_amount - extract_amount) * 100 <= abs(extract_amount) AS matches
FROM s
