WITH requested AS (
    SELECT request_id, run_dir, list_distinct(list(file_path)) AS asked
    FROM ingest_requests
    GROUP BY ALL
), staged AS (
    SELECT regexp_extract(file_path, '(?s)^(.*)/', 1) AS run_dir, list(DISTINCT file_path) AS held
    FROM seq_reads
    GROUP BY ALL
)
SELECT
    request_id,
    run_dir,
    len(asked) AS n_requested,
    coalesce(len(held), 0) AS n_staged,
    n_requested - coalesce(len(list_intersect(asked, held)), 0) AS n_missing,
    n_staged - (n_requested - n_missing) AS n_extra,
    CASE
        WHEN n_staged = 0 THEN 'load'
        WHEN n_missing = 0 AND n_extra = 0 THEN 'reuse'
        ELSE 'conflict'
    END AS decision
FROM requested
LEFT JOIN staged USING (run_dir)
