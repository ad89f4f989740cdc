SELECT
    file_path,
    count(*) FILTER (
        regexp_full_match(sequence, '[ACGTRYKMSWBDHVNacgtrykmswbdhvn]*')
        AND length(sequence) = length
        AND len(quality_scores) = length
        AND list_count(quality_scores) = length
        AND coalesce(list_sum(quality_scores), 0) >= 25 * length
    ) AS n_valid,
    count(*) - n_valid AS n_invalid
FROM seq_reads
GROUP BY file_path
