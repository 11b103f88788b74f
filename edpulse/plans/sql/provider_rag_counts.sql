-- Per month and RAG status, the number of monthly provider returns.
WITH providers AS (SELECT DISTINCT * FROM ae_provider_returns),
monthly AS (SELECT * FROM providers WHERE period_type = 'Monthly')
SELECT report_date,
       CASE WHEN pct_within_4h >= 95 THEN 'Green' WHEN pct_within_4h >= 70 THEN 'Amber'
            WHEN pct_within_4h IS NOT NULL THEN 'Red' END AS rag_status,
       CAST(COUNT(*) AS BIGINT) AS row_count
FROM monthly
WHERE report_date IS NOT NULL
GROUP BY 1, 2
