-- 12-hour waits per provider and month against the same month a year before.
WITH m AS (
    SELECT org_code, CAST(date_trunc('month', report_date) AS DATE) AS month, MAX(over_12h) AS w, MAX(over_4h) AS b
    FROM ae_provider_returns
    WHERE period_type = 'Monthly' AND org_code IS NOT NULL AND report_date IS NOT NULL
    GROUP BY ALL
), s AS (SELECT *, 100.0::DOUBLE * w / NULLIF(b, 0) AS severity FROM m)
SELECT n.org_code, n.month, n.w AS over_12h, o.w AS over_12h_before, n.w - o.w AS over_12h_change,
       n.severity, o.severity AS severity_before, n.severity - o.severity AS severity_change
FROM s n JOIN s o ON n.org_code = o.org_code AND n.month = o.month + INTERVAL 12 MONTH
