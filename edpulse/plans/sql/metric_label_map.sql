-- Raw metric labels of both eras with their normalised form and row counts.
WITH labels AS (
    SELECT 'ECDS_Supplementary' AS source_report, metric FROM supplementary_cells
    UNION ALL
    SELECT 'ECDS_Activity' AS source_report, metric FROM activity_cells
)
SELECT source_report,
       metric AS raw_metric,
       regexp_replace(regexp_replace(lower(metric), '[^0-9a-z]+', '_', 'g'), '^_+|_+$', '', 'g') AS metric,
       CAST(COUNT(*) AS BIGINT) AS cell_count
FROM labels
GROUP BY source_report, metric
