WITH attempts AS (
    SELECT *, row_number() OVER (
        PARTITION BY batch_id, input_path ORDER BY started_at DESC, run_id DESC
    ) = 1 AS is_last
    FROM (SELECT DISTINCT * FROM annotation_runs)
)
SELECT
    batch_id,
    count(*) FILTER (is_last) AS n_genomes,
    count(*) FILTER (is_last AND exit_code = 0) AS n_succeeded,
    n_genomes - n_succeeded AS n_failed,
    count(*) AS n_attempts
FROM attempts
GROUP BY batch_id
