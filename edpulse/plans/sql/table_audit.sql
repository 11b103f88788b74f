-- Row and column counts of each raw table.
WITH counts AS (
    SELECT 'ae_monthly_returns' AS table_name, COUNT(*) AS row_count FROM ae_monthly_returns
    UNION ALL SELECT 'ae_provider_returns', COUNT(*) FROM ae_provider_returns
    UNION ALL SELECT 'nel_growth_returns', COUNT(*) FROM nel_growth_returns
    UNION ALL SELECT 'supplementary_cells', COUNT(*) FROM supplementary_cells
    UNION ALL SELECT 'activity_cells', COUNT(*) FROM activity_cells
    UNION ALL SELECT 'performance_cells', COUNT(*) FROM performance_cells
    UNION ALL SELECT 'ae_event_feed', COUNT(*) FROM ae_event_feed
)
SELECT c.table_name,
       CAST(c.row_count AS BIGINT) AS row_count,
       CAST((SELECT COUNT(*) FROM information_schema.columns i WHERE i.table_name = c.table_name) AS INTEGER)
         AS column_count
FROM counts c
