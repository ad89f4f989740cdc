SELECT
    file_path,
    count(DISTINCT request_id) AS n_requests,
    min(requested_at) AS first_requested_at,
    NOT ends_with(file_path, '.gz') AS splittable
FROM ingest_requests
ANTI JOIN seq_reads USING (file_path)
WHERE file_path IS NOT NULL
GROUP BY file_path
