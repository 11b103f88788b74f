-- Quarterly provider returns minus the sum of their monthly returns.
WITH p AS (
    SELECT org_code, period_type,
           CAST(date_trunc(CASE period_type WHEN 'Monthly' THEN 'month' ELSE 'quarter' END, report_date) AS DATE) AS start,
           MAX(attendances) AS a, MAX(over_4h) AS b, MAX(over_12h) AS c,
           COUNT(DISTINCT (attendances, over_4h, over_12h, pct_within_4h)) AS versions
    FROM ae_provider_returns
    WHERE period_type IN ('Monthly', 'Quarterly') AND org_code IS NOT NULL AND report_date IS NOT NULL
    GROUP BY ALL
), d AS (
    SELECT q.org_code, q.start AS quarter_start, CAST(COUNT(m.start) AS INTEGER) AS months_reported,
           CASE WHEN COUNT(m.a) = COUNT(m.start) THEN CAST(q.a - SUM(m.a) AS BIGINT) END AS attendances_diff,
           CASE WHEN COUNT(m.b) = COUNT(m.start) THEN CAST(q.b - SUM(m.b) AS BIGINT) END AS over_4h_diff,
           CASE WHEN COUNT(m.c) = COUNT(m.start) THEN CAST(q.c - SUM(m.c) AS BIGINT) END AS over_12h_diff,
           q.versions > 1 OR COALESCE(MAX(m.versions), 0) > 1 AS revised
    FROM p q LEFT JOIN p m ON m.period_type = 'Monthly' AND m.org_code = q.org_code AND date_trunc('quarter', m.start) = q.start
    WHERE q.period_type = 'Quarterly'
    GROUP BY q.org_code, q.start, q.a, q.b, q.c, q.versions
)
SELECT org_code, quarter_start, months_reported, attendances_diff, over_4h_diff, over_12h_diff,
       CASE WHEN COALESCE(attendances_diff, over_4h_diff, over_12h_diff) IS NOT NULL
            THEN COALESCE(attendances_diff, 0) = 0 AND COALESCE(over_4h_diff, 0) = 0 AND COALESCE(over_12h_diff, 0) = 0
       END AS consistent, revised
FROM d
