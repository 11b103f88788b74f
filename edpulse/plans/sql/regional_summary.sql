-- Per region over monthly provider returns: attendances, unweighted mean 4-hour share, providers.
WITH providers AS (SELECT DISTINCT * FROM ae_provider_returns),
monthly AS (SELECT * FROM providers WHERE period_type = 'Monthly')
SELECT region,
       CAST(SUM(attendances) AS BIGINT) AS total_attendances,
       AVG(pct_within_4h) AS avg_pct_within_4h,
       CAST(COUNT(DISTINCT org_code) AS BIGINT) AS provider_count
FROM monthly
GROUP BY region
