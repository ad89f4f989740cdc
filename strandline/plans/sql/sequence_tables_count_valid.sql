WITH verdicts(table_name, is_valid) AS (
    SELECT 'seq_reads', regexp_full_match(sequence, '[ATGCNatgcn]*')
        AND length(sequence) = length AND len(quality_scores) = length
    FROM seq_reads
    UNION ALL
    SELECT 'read_pairs', regexp_full_match(sequence || sequence_2, '[ATGCNatgcn]*')
        AND length(sequence) = length AND len(quality_scores) = length
        AND length(sequence_2) = length_2 AND len(quality_scores_2) = length_2
    FROM read_pairs
    UNION ALL
    SELECT 'contigs', regexp_full_match(sequence, '[ATGCNatgcn]*') AND length(sequence) = length
    FROM contigs
    UNION ALL
    SELECT 'proteins', regexp_full_match(sequence, '[A-Za-z*_]*') AND length(sequence) = length
    FROM proteins
)
SELECT
    table_name,
    count(verdicts.table_name) FILTER (is_valid) AS n_valid,
    count(verdicts.table_name) FILTER (is_valid IS NOT TRUE) AS n_invalid
FROM unnest(['seq_reads', 'read_pairs', 'contigs', 'proteins']) AS names(table_name)
LEFT JOIN verdicts USING (table_name)
GROUP BY table_name
