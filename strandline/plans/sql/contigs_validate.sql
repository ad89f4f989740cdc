SELECT
    file_path,
    record_id,
    seq_id,
    nullif(length(regexp_extract(sequence, '^[ATGCNatgcn]*')), length(sequence)) + 1
        AS first_bad_position,
    coalesce(length(sequence) = length, false) AS length_ok,
    length_ok AND first_bad_position IS NULL AS is_valid
FROM contigs
