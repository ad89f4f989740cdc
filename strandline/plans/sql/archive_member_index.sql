WITH pieces AS (
    SELECT
        file_path AS archive,
        regexp_replace(unnest(string_split(body, chr(10) || '>>>>>file_path:')[2:]), '\n\z', '')
            AS piece
    FROM archive_files
    WHERE kind = 'fastq' AND starts_with(split_part(file_path, '/', -1), 'part-')
), copies AS (
    SELECT
        archive,
        split_part(piece, chr(10), 1) AS file_path,
        substr(piece, strpos(piece, chr(10)) + 1) AS content
    FROM pieces
    WHERE strpos(piece, chr(10)) > 1
)
SELECT
    file_path,
    count(*) AS n_copies,
    count(DISTINCT content) AS n_versions,
    count(DISTINCT archive) AS n_archives,
    max(length(content)) AS kept_chars,
    min(archive) AS first_archive
FROM copies
GROUP BY file_path
