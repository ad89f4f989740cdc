SELECT
    file_path,
    record_id,
    seq_id,
    (regexp_full_match(sequence, '[ATGCNatgcn]*')
        AND length(sequence) = length AND len(quality_scores) = length) IS TRUE AS mate_1_valid,
    (regexp_full_match(sequence_2, '[ATGCNatgcn]*')
        AND length(sequence_2) = length_2 AND len(quality_scores_2) = length_2) IS TRUE
        AS mate_2_valid,
    mate_1_valid AND mate_2_valid AS is_valid
FROM read_pairs
