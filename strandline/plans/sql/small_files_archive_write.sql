SELECT DISTINCT file_path, strlen(body) AS n_bytes, md5(body) AS body_md5
FROM fastq_files
WHERE file_path <> ''
  AND NOT contains(file_path, chr(10))
  AND NOT contains(file_path, '>>>>>file_path:')
  AND NOT contains(body, '>>>>>file_path:')
