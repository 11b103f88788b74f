-- As the calendar-year trend, with April-to-March years labelled by their starting year.
WITH raw AS (
    SELECT *, regexp_replace(report_date, '^\s+|\s+$', '', 'g') AS t FROM ae_monthly_returns
), dated AS (
    SELECT DISTINCT
        CASE WHEN regexp_full_match(t, '[0-9]{4}(-[0-9]{2}(-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?)?)?')
             THEN TRY_CAST(CASE length(t) WHEN 4 THEN t || '-01-01' WHEN 7 THEN t || '-01' ELSE substr(t, 1, 10) END AS DATE)
        END AS report_date,
        org_code, parent_org, org_name, a_e_attendances_type_1, a_e_attendances_type_2,
        a_e_attendances_other_departments, attendances_over_4_hrs_all_types, within_4_hrs_all_types,
        within_4_hrs_all_types_1, waits_4_12_hrs_from_decision_to_admit, waits_12_hrs_from_decision_to_admit,
        emergency_admissions_via_a_e, patients_over_12_hrs_in_department
    FROM raw
), monthly AS (
    SELECT * FROM dated
    WHERE org_code IS NOT NULL AND upper(regexp_replace(org_code, '^\s+|\s+$', '', 'g')) <> 'TOTAL'
), rows AS (
    SELECT report_date,
           COALESCE(a_e_attendances_type_1, 0) + COALESCE(a_e_attendances_type_2, 0)
             + COALESCE(a_e_attendances_other_departments, 0) AS att,
           COALESCE(attendances_over_4_hrs_all_types, 0) AS br,
           CASE WHEN regexp_full_match(regexp_replace(waits_12_hrs_from_decision_to_admit, '^\s+|\s+$', '', 'g'),
                                       '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN CAST(regexp_replace(waits_12_hrs_from_decision_to_admit, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS w12
    FROM monthly
)
SELECT CAST(year(report_date - INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year,
       CAST(SUM(att) AS BIGINT) AS total_attendances,
       CAST(SUM(br) AS BIGINT) AS over_4h,
       CASE WHEN SUM(att) = 0 THEN NULL
            ELSE CAST(SUM(br) AS DOUBLE) * 100.0 / CAST(SUM(att) AS DOUBLE) END AS pct_over4hrs
FROM rows
WHERE report_date IS NOT NULL
GROUP BY 1
