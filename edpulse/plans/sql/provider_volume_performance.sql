-- Per provider over monthly returns: total attendances, mean 4-hour share and returns.
WITH providers AS (SELECT DISTINCT * FROM ae_provider_returns),
monthly AS (SELECT * FROM providers WHERE period_type = 'Monthly')
SELECT org_code,
       CAST(SUM(attendances) AS BIGINT) AS total_attendances,
       AVG(pct_within_4h) AS avg_pct_within_4h,
       CAST(COUNT(*) AS BIGINT) AS month_count
FROM monthly
GROUP BY org_code
