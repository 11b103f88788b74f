-- Attendances and 4-hour breaches at six levels, each summed by its own query.
WITH r AS (
    SELECT DISTINCT * FROM ae_provider_returns
    WHERE period_type = 'Monthly' AND org_code IS NOT NULL AND report_date IS NOT NULL
), g AS (
    SELECT org_code, region FROM r WHERE region IS NOT NULL GROUP BY org_code, region
    QUALIFY ROW_NUMBER() OVER (PARTITION BY org_code ORDER BY COUNT(*) DESC, region) = 1
), m AS (
    SELECT g.region, r.org_code, CAST(date_trunc('month', report_date) AS DATE) AS month,
           COALESCE(MAX(attendances), 0) AS a, COALESCE(MAX(over_4h), 0) AS b
    FROM r LEFT JOIN g ON r.org_code = g.org_code GROUP BY ALL
), t AS (
    SELECT 'national' AS level, NULL AS region, NULL AS org_code, NULL AS month, SUM(a) AS a, SUM(b) AS b, COUNT(DISTINCT org_code) AS n
    FROM m HAVING COUNT(*) > 0
    UNION ALL SELECT 'region', region, NULL, NULL, SUM(a), SUM(b), COUNT(DISTINCT org_code) FROM m GROUP BY region
    UNION ALL SELECT 'provider', region, org_code, NULL, SUM(a), SUM(b), 1 FROM m GROUP BY region, org_code
    UNION ALL SELECT 'national_month', NULL, NULL, month, SUM(a), SUM(b), COUNT(DISTINCT org_code) FROM m GROUP BY month
    UNION ALL SELECT 'region_month', region, NULL, month, SUM(a), SUM(b), COUNT(DISTINCT org_code) FROM m GROUP BY region, month
    UNION ALL SELECT 'provider_month', region, org_code, month, SUM(a), SUM(b), 1 FROM m GROUP BY region, org_code, month
)
SELECT level, region, org_code, month, CAST(a AS BIGINT) AS attendances, CAST(b AS BIGINT) AS over_4h,
       100.0::DOUBLE * b / NULLIF(a, 0) AS pct_over_4h, n AS provider_count
FROM t
