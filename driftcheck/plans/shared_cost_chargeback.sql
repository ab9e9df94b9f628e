-- Cost of every team with its share of the cost that no team owns on its fleet.
WITH once AS (
  SELECT DISTINCT usage_id, period, fleet, owner.team AS team, coalesce(cost, 0) AS cost FROM compute_usage
), own AS (
  SELECT period, fleet, team, (sum(cost) * 100)::HUGEINT AS own FROM once GROUP BY ALL
), weighed AS (
  SELECT *, CASE WHEN team IS NULL THEN 0 ELSE greatest(own, 0) END AS weight,
         (sum(CASE WHEN team IS NULL THEN 0 ELSE greatest(own, 0) END) OVER f)::HUGEINT AS total,
         coalesce(sum(own) FILTER (team IS NULL) OVER f, 0)::HUGEINT AS shared
  FROM own WINDOW f AS (PARTITION BY period, fleet)
), parts AS (
  SELECT *, CASE WHEN total > 0 THEN abs(shared) * weight // total ELSE 0 END AS whole,
         CASE WHEN total > 0 THEN abs(shared) * weight % total ELSE 0 END AS cut
  FROM weighed
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY period, fleet ORDER BY cut DESC, team NULLS LAST) AS turn,
         CASE WHEN total > 0 THEN abs(shared) - (sum(whole) OVER (PARTITION BY period, fleet))::HUGEINT ELSE 0 END AS missing
  FROM parts
), shares AS (
  SELECT period, fleet, team, CASE WHEN team IS NULL THEN 0 ELSE own END AS own,
         CASE WHEN team IS NULL THEN own ELSE sign(shared) * (whole + (turn <= missing)::INT) END AS share
  FROM ranked WHERE team IS NOT NULL OR total = 0
)
SELECT period, fleet, team, (own::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS own_cost,
       (share::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS shared_cost, ((own + share)::DECIMAL(30, 0) * 0.01)::DECIMAL(29, 2) AS total_cost
FROM shares
