SELECT
    input_path,
    run_id,
    batch_id,
    started_at,
    CASE
        WHEN exit_code = 0 THEN 'succeeded'
        WHEN exit_code IS NULL THEN 'lost'
        ELSE 'failed'
    END AS status
FROM annotation_runs
QUALIFY row_number() OVER (PARTITION BY input_path ORDER BY started_at DESC, run_id DESC) = 1
