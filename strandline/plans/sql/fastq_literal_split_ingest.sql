WITH pieces AS (
    SELECT file_path, unnest(texts) AS piece, generate_subscripts(texts, 1) - 1 AS record_id
    FROM (SELECT DISTINCT file_path, string_split(body, chr(10) || '@') AS texts FROM fastq_files)
), records AS (
    SELECT *, string_split(rtrim(regexp_replace(piece, '^@', ''), chr(10)), chr(10)) AS lines
    FROM pieces
)
SELECT
    file_path,
    record_id,
    split_part(lines[1], ' ', 1) AS seq_id,
    substr(lines[1], length(seq_id) + 2) AS description,
    lines[2] AS sequence,
    length(lines[2]) AS length,
    array_to_string([ascii(lines[4][n]) - 33 FOR n IN range(1, length(lines[4]) + 1)], ',')
        AS scores
FROM records
WHERE regexp_full_match(lines[4], '[!-~]*')
