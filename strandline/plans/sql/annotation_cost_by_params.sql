WITH attempts AS (
    SELECT DISTINCT
        run_id,
        coalesce(extra_params, '') AS params,
        exit_code,
        (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS seconds
    FROM annotation_runs
)
SELECT
    params AS extra_params,
    count(*) AS n_attempts,
    count(*) FILTER (exit_code = 0) AS n_succeeded,
    count(*) FILTER (exit_code <> 0) AS n_failed,
    count(*) FILTER (exit_code IS NULL) AS n_lost,
    avg(seconds) FILTER (exit_code = 0) AS mean_seconds,
    max(seconds) FILTER (exit_code = 0) AS longest_seconds,
    coalesce(sum(seconds) FILTER (exit_code <> 0), 0) AS wasted_seconds
FROM attempts
GROUP BY params
