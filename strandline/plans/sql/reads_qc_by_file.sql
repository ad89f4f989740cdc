WITH verdicts AS (
    SELECT
        file_path,
        sequence IS NULL OR length IS NULL OR quality_scores IS NULL AS missing,
        NOT missing AND NOT regexp_full_match(sequence, '[ATGCNatgcn]*') AS bad_letters,
        NOT missing AND length(sequence) <> length AS bad_length,
        NOT missing AND len(quality_scores) <> length AS bad_scores,
        missing OR bad_letters OR bad_length OR bad_scores AS invalid
    FROM seq_reads
)
SELECT
    file_path,
    count(*) AS n_rows,
    count(*) FILTER (NOT invalid) AS n_valid,
    count(*) FILTER (invalid) AS n_invalid,
    count(*) FILTER (missing) AS n_null,
    count(*) FILTER (bad_letters) AS n_bad_letters,
    count(*) FILTER (bad_length) AS n_bad_length,
    count(*) FILTER (bad_scores) AS n_bad_scores
FROM verdicts
GROUP BY file_path
