SELECT
    date_trunc('hour', started_at) AS hour_start,
    count(*) AS n_attempts,
    count(*) FILTER (exit_code = 0) AS n_succeeded,
    count(*) FILTER (exit_code <> 0) AS n_failed,
    count(*) FILTER (exit_code IS NULL) AS n_lost
FROM (SELECT DISTINCT * FROM annotation_runs)
GROUP BY hour_start
