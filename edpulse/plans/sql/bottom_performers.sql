-- The ten lowest-scoring providers of the scorecard, ties by code.
WITH providers AS (SELECT DISTINCT * FROM ae_provider_returns),
monthly AS (SELECT * FROM providers WHERE period_type = 'Monthly'),
scored AS (
    SELECT org_code,
           CAST(SUM(attendances) AS BIGINT) AS total_attendances,
           AVG(pct_within_4h) AS score,
           CAST(COUNT(*) AS BIGINT) AS month_count
    FROM monthly
    WHERE org_code IS NOT NULL
    GROUP BY org_code
    HAVING SUM(attendances) >= 50000
), scorecard AS (
    SELECT org_code, total_attendances, score,
           CASE WHEN score >= 95 THEN 'Green' WHEN score >= 70 THEN 'Amber' WHEN score IS NOT NULL THEN 'Red' END
             AS rag_status,
           month_count
    FROM scored
)
SELECT CAST(row_number() OVER (ORDER BY score, org_code) AS INTEGER) AS position, *
FROM scorecard
WHERE score IS NOT NULL
ORDER BY score, org_code
LIMIT 10
