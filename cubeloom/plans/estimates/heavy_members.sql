SELECT axis, member_name, count(*) AS approx_rows, (SELECT count(*) FROM cube_analyse) AS total_rows
FROM (UNPIVOT cube_analyse ON imputation, organisation, ressource INTO NAME axis VALUE member_name)
GROUP BY axis, member_name
HAVING count(*) * 100 >= (SELECT count(*) FROM cube_analyse)
