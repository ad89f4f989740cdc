WITH reads AS (
    SELECT DISTINCT *, regexp_extract(file_path, '(?s)^(.*)/', 1) AS run_dir
    FROM seq_reads
    WHERE regexp_full_match(sequence, '[ATGCNatgcn]*')
      AND length(sequence) = length
      AND len(quality_scores) = length
), bases AS (
    SELECT run_dir, base_position, upper(sequence[base_position]) AS letter, score
    FROM reads, unnest(quality_scores) WITH ORDINALITY AS scores(score, base_position)
)
SELECT
    run_dir,
    base_position,
    count(*) AS n_reads,
    count(*) FILTER (letter = 'A') AS n_a,
    count(*) FILTER (letter = 'C') AS n_c,
    count(*) FILTER (letter = 'G') AS n_g,
    count(*) FILTER (letter = 'T') AS n_t,
    count(*) FILTER (letter = 'N') AS n_n,
    avg(score) AS mean_score,
    quantile_disc(score, 0.25)::INTEGER AS score_p25,
    quantile_disc(score, 0.5)::INTEGER AS score_p50,
    quantile_disc(score, 0.75)::INTEGER AS score_p75
FROM bases
GROUP BY run_dir, base_position
