-- Per reviewer: reviews, real issues, alerts without a verdict and the last review.
SELECT reviewer, count(*) AS reviews, count(*) FILTER (WHERE is_issue) AS issues, count(*) FILTER (WHERE is_issue IS NULL) AS unlabeled,
       CASE WHEN count(is_issue) > 0 THEN count(*) FILTER (WHERE is_issue) / count(is_issue) END AS issue_rate,
       max(reviewed_at) AS last_reviewed_at
FROM alert_reviews GROUP BY reviewer
