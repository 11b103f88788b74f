-- Missing, readable and unreadable report dates per raw report table.
WITH texts AS (
    SELECT 'ae_monthly_returns' AS table_name, report_date AS d FROM ae_monthly_returns
    UNION ALL SELECT 'supplementary_cells', report_date FROM supplementary_cells
    UNION ALL SELECT 'activity_cells', report_date FROM activity_cells
    UNION ALL SELECT 'performance_cells', report_date FROM performance_cells
), judged AS (
    SELECT table_name, d IS NULL AS missing,
           regexp_full_match(regexp_replace(d, '^\s+|\s+$', '', 'g'),
               '[0-9]{4}(-[0-9]{2}(-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?)?)?')
           AND TRY_CAST(CASE length(regexp_replace(d, '^\s+|\s+$', '', 'g'))
                            WHEN 4 THEN regexp_replace(d, '^\s+|\s+$', '', 'g') || '-01-01'
                            WHEN 7 THEN regexp_replace(d, '^\s+|\s+$', '', 'g') || '-01'
                            ELSE substr(regexp_replace(d, '^\s+|\s+$', '', 'g'), 1, 10) END AS DATE) IS NOT NULL AS ok
    FROM texts
    UNION ALL SELECT 'ae_provider_returns', report_date IS NULL, report_date IS NOT NULL FROM ae_provider_returns
    UNION ALL SELECT 'nel_growth_returns', report_date IS NULL, report_date IS NOT NULL FROM nel_growth_returns
)
SELECT table_name,
       CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) FILTER (WHERE missing) AS BIGINT) AS null_dates,
       CAST(COUNT(*) FILTER (WHERE NOT missing AND ok) AS BIGINT) AS valid_dates,
       CAST(COUNT(*) FILTER (WHERE NOT missing AND NOT COALESCE(ok, FALSE)) AS BIGINT) AS invalid_dates
FROM judged
GROUP BY table_name
