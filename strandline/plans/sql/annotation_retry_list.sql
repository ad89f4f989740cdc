WITH genomes AS (
    SELECT *, 'out/' || regexp_replace(file_path, '\.[a-z]+$', '') AS output_path
    FROM genome_files
    WHERE regexp_matches(file_path, '(^|/)[^./][^/]*\.(gbff|gb|gbk|fasta|faa|fa)$')
), last_attempts AS (
    SELECT *, count(*) OVER (PARTITION BY input_path) AS n
    FROM (SELECT DISTINCT * FROM annotation_runs)
    QUALIFY row_number() OVER (PARTITION BY input_path ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT
    file_path,
    output_path,
    CASE
        WHEN run_id IS NULL THEN 'never_run'
        WHEN exit_code IS DISTINCT FROM 0 THEN 'failed'
        WHEN modified_at > started_at THEN 'changed'
    END AS reason,
    coalesce(n, 0) AS n_attempts,
    run_id AS last_run_id,
    exit_code AS last_exit_code
FROM genomes
LEFT JOIN last_attempts ON input_path = file_path
WHERE reason IS NOT NULL
