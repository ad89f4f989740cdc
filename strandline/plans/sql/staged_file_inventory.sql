SELECT
    file_path,
    count(*) AS n_rows,
    count(DISTINCT record_id) AS n_records,
    n_rows - n_records AS n_repeated,
    count(DISTINCT seq_id) AS n_ids
FROM seq_reads
GROUP BY file_path
