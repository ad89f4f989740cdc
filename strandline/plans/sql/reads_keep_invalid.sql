SELECT
    file_path, record_id, seq_id, description, sequence, length,
    CASE WHEN quality_scores IS NOT NULL THEN coalesce(array_to_string(
        list_transform(quality_scores, lambda score: coalesce(score::VARCHAR, 'null')), ','
    ), '') END AS scores,
    CASE
        WHEN sequence IS NULL OR length IS NULL OR quality_scores IS NULL THEN 'null'
        WHEN NOT regexp_full_match(sequence, '[ATGCNatgcn]*') THEN 'letters'
        WHEN length(sequence) <> length THEN 'length'
        WHEN len(quality_scores) <> length THEN 'scores'
    END AS reason
FROM seq_reads
WHERE reason IS NOT NULL
