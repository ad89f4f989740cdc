WITH lines AS (
    SELECT file_path, line, line_no
    FROM (SELECT DISTINCT file_path, body FROM fastq_files),
        unnest(regexp_split_to_array(body, '\r?\n')) WITH ORDINALITY AS split(line, line_no)
), marked AS (
    SELECT *, line_no = 1 OR line LIKE '@%' AND (
        lag(line, 3) OVER file LIKE '@%'
        AND length(lag(line, 2) OVER file) = length(line)
        AND lag(line, 1) OVER file LIKE '+%'
    ) IS NOT TRUE AS starts_record
    FROM lines
    WINDOW file AS (PARTITION BY file_path ORDER BY line_no)
), numbered AS (
    SELECT *, count(*) FILTER (starts_record) OVER file - 1 AS record_id
    FROM marked
    WINDOW file AS (PARTITION BY file_path ORDER BY line_no)
), records AS (
    SELECT file_path, record_id, list(line ORDER BY line_no) AS lines
    FROM numbered
    GROUP BY ALL
    HAVING max(line_no) FILTER (line <> '') - min(line_no) >= 3
)
SELECT
    file_path,
    record_id,
    regexp_extract(lines[1], '^@?([^ ]*)', 1) AS seq_id,
    regexp_extract(lines[1], ' (.*)', 1) AS description,
    lines[2] AS sequence,
    length(lines[2]) AS length,
    coalesce(array_to_string(
        list_transform(regexp_extract_all(lines[4], '.'), lambda mark: ascii(mark) - 33), ','
    ), '') AS scores
FROM records
WHERE regexp_full_match(lines[4], '[!-~]*')
