WITH reads AS (
    SELECT DISTINCT *, coalesce(list_sum(quality_scores), 0) AS score_sum
    FROM seq_reads
    WHERE regexp_full_match(sequence, '[ATGCNatgcn]*')
      AND length(sequence) = length
      AND len(quality_scores) = length
)
SELECT
    file_path,
    record_id,
    first_value(record_id) OVER (copies ORDER BY score_sum DESC, record_id) AS best_record_id,
    count(*) OVER copies AS n_copies,
    record_id <> best_record_id AS is_duplicate
FROM reads
WINDOW copies AS (PARTITION BY file_path, upper(sequence))
