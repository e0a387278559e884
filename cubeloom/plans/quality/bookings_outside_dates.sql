WITH bookings AS (
    SELECT periode, version_fpm, imputation, organisation, ressource, v,
        (periode || '-01')::DATE AS first_day,
        unnest(['before_project', 'after_project', 'before_employment', 'after_employment'])
            AS reason,
        unnest([i.start_date, i.end_date, r.start_date, r.end_date]) AS limit_date
    FROM base JOIN imputations i USING (imputation) JOIN resources r USING (ressource)
    WHERE measure = 'Jours_imputés' AND v > 0
)
SELECT periode, version_fpm, imputation, organisation, ressource, reason, v AS booked_days,
    limit_date
FROM (
    SELECT *, try_cast(regexp_extract(limit_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS bound
    FROM bookings
)
WHERE if(reason LIKE 'before%', last_day(first_day) < bound, first_day > bound)
