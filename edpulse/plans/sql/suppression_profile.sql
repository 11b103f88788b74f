-- Value classes of each long report: numeric, star, dash, empty, NULL, other.
WITH cells AS (
    SELECT 'supplementary_cells' AS table_name, value FROM supplementary_cells
    UNION ALL SELECT 'activity_cells', value FROM activity_cells
    UNION ALL SELECT 'performance_cells', value FROM performance_cells
), classed AS (
    SELECT table_name,
           CASE WHEN value IS NULL THEN 'null_value'
                WHEN regexp_full_match(value, '\s*') THEN 'empty'
                WHEN regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'),
                                       '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'numeric'
                WHEN regexp_replace(value, '^\s+|\s+$', '', 'g') = '*' THEN 'star'
                WHEN regexp_replace(value, '^\s+|\s+$', '', 'g') = '-' THEN 'dash'
                ELSE 'other' END AS cls
    FROM cells
)
SELECT table_name,
       CAST(COUNT(*) FILTER (WHERE cls = 'numeric') AS BIGINT) AS numeric,
       CAST(COUNT(*) FILTER (WHERE cls = 'star') AS BIGINT) AS star,
       CAST(COUNT(*) FILTER (WHERE cls = 'dash') AS BIGINT) AS dash,
       CAST(COUNT(*) FILTER (WHERE cls = 'empty') AS BIGINT) AS empty,
       CAST(COUNT(*) FILTER (WHERE cls = 'null_value') AS BIGINT) AS null_value,
       CAST(COUNT(*) FILTER (WHERE cls = 'other') AS BIGINT) AS other
FROM classed
GROUP BY table_name
