WITH genomes AS (
    SELECT *, 'out/' || regexp_replace(file_path, '\.[a-z]+$', '') AS output_path
    FROM genome_files
    WHERE regexp_matches(file_path, '(^|/)[^./][^/]*\.(gbff|gb|gbk|fasta|faa|fa)$')
)
SELECT
    file_path,
    regexp_extract(file_path, '(?s)^(.*)/', 1) AS input_dir,
    regexp_extract(file_path, '[a-z]+$') AS extension,
    size_bytes,
    output_path,
    count(*) OVER (PARTITION BY input_dir) AS n_in_dir,
    count(*) OVER (PARTITION BY output_path) > 1 AS collides
FROM genomes
