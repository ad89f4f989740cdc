SELECT file_path, strlen(body) AS n_bytes, md5(body) AS body_md5
FROM region_files
WHERE regexp_full_match(file_path, '[^/]*/[^/]*/[^/]*\.region[^/]*\.gbk')
  AND NOT contains(file_path, chr(10))
  AND NOT contains(file_path, '>>>split_gbk_file:#')
  AND NOT contains(body, '>>>split_gbk_file:#')
