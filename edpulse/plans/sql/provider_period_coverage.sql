-- Provider periods that are missing or reported with different figures.
WITH r AS (
    SELECT DISTINCT org_code, period_type, attendances, over_4h, over_12h, pct_within_4h,
           CAST(date_trunc(CASE period_type WHEN 'Monthly' THEN 'month' ELSE 'quarter' END, report_date) AS DATE) AS period_start
    FROM ae_provider_returns
    WHERE period_type IN ('Monthly', 'Quarterly') AND org_code IS NOT NULL AND report_date IS NOT NULL
), found AS (
    SELECT org_code, period_type, period_start, COUNT(*) AS version_count FROM r GROUP BY ALL
), calendar AS (
    SELECT 'Monthly' AS period_type, CAST(d AS DATE) AS period_start
    FROM generate_series(DATE '2023-04-01', DATE '2026-03-01', INTERVAL 1 MONTH) AS t(d)
    UNION ALL
    SELECT 'Quarterly', CAST(d AS DATE) FROM generate_series(DATE '2023-04-01', DATE '2026-03-01', INTERVAL 3 MONTH) AS t(d)
)
SELECT org_code, period_type, period_start, 'missing' AS status, CAST(0 AS BIGINT) AS version_count
FROM (SELECT DISTINCT org_code FROM r) CROSS JOIN calendar ANTI JOIN found USING (org_code, period_type, period_start)
UNION ALL
SELECT org_code, period_type, period_start, 'conflicting', version_count FROM found WHERE version_count > 1
