SELECT
    file_path, record_id, seq_id, description, sequence, length,
    CASE WHEN quality_scores IS NOT NULL THEN coalesce(array_to_string(
        list_transform(quality_scores, lambda score: coalesce(score::VARCHAR, 'null')), ','
    ), '') END AS scores
FROM seq_reads
WHERE regexp_full_match(sequence, '[ATGCNatgcn]*')
  AND length(sequence) = length
  AND len(quality_scores) = length
