-- Cost, vCPU hours and accounts per owning team, environment and month.
SELECT owner.team AS team, owner.env AS env, period, count(*) AS rows, sum(cost) AS cost, CAST(sum(CAST(vcpu_hours AS DECIMAL(38,12))) AS DOUBLE) AS vcpu_hours,
       count(DISTINCT account_id) AS accounts
FROM compute_usage GROUP BY ALL
