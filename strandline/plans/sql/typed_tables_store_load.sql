WITH stored AS (
    SELECT 'seq_reads' AS table_name, * FROM seq_reads
    UNION ALL BY NAME SELECT 'read_pairs' AS table_name, * FROM read_pairs
    UNION ALL BY NAME SELECT 'contigs' AS table_name, * FROM contigs
    UNION ALL BY NAME SELECT 'proteins' AS table_name, * FROM proteins
)
SELECT
    table_name,
    file_path,
    count(*) AS n_rows,
    count(*) - count(sequence) AS n_null_sequences,
    sum(length(concat(sequence, sequence_2)))::BIGINT AS n_letters,
    coalesce(sum(list_sum(list_concat(quality_scores, quality_scores_2))), 0)::BIGINT AS score_sum
FROM stored
GROUP BY table_name, file_path
