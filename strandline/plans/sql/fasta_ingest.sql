WITH files AS (
    SELECT
        file_path,
        string_split(chr(10) || replace(body, chr(13) || chr(10), chr(10)), chr(10) || '>')[2:]
            AS texts
    FROM genome_files
    WHERE regexp_matches(file_path, '\.(fa|fasta|faa)\z')
), records AS (
    SELECT
        file_path,
        generate_subscripts(texts, 1) - 1 AS record_id,
        string_split(unnest(texts), chr(10)) AS lines
    FROM files
)
SELECT
    file_path,
    record_id,
    if(ends_with(file_path, '.faa'), 'protein', 'contig') AS table_type,
    split_part(lines[1], ' ', 1) AS seq_id,
    substr(lines[1], length(seq_id) + 2) AS description,
    array_to_string(lines[2:], '') AS sequence,
    length(array_to_string(lines[2:], '')) AS length
FROM records
