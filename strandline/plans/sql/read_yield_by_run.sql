WITH reads AS (
    SELECT DISTINCT *, regexp_extract(file_path, '(?s)^(.*)/', 1) AS run_dir
    FROM seq_reads
    WHERE regexp_full_match(sequence, '[ATGCNatgcn]*')
      AND length(sequence) = length
      AND len(quality_scores) = length
), grouped AS (
    SELECT 'file' AS grain, file_path AS group_name, * FROM reads
    UNION ALL SELECT 'run', run_dir, * FROM reads
    UNION ALL SELECT 'total', '', * FROM reads
)
SELECT
    grain,
    group_name,
    count(*) AS n_reads,
    sum(length)::BIGINT AS n_bases,
    sum(length(regexp_replace(sequence, '[^GCgc]', '', 'g')))
        / nullif(sum(length(regexp_replace(sequence, '[Nn]', '', 'g'))), 0) AS gc_fraction,
    sum(len(list_filter(quality_scores, lambda score: score >= 30)))
        / nullif(sum(list_count(quality_scores)), 0) AS q30_fraction,
    sum(list_sum(quality_scores)) / nullif(sum(list_count(quality_scores)), 0) AS mean_score
FROM grouped
GROUP BY grain, group_name
