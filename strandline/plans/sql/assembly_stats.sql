WITH ranked AS (
    SELECT
        *,
        row_number() OVER longest_first AS place,
        2 * sum(length) OVER longest_first >= sum(length) OVER (PARTITION BY file_path) AS reached
    FROM (SELECT DISTINCT * FROM contigs)
    WHERE regexp_full_match(sequence, '[ATGCNatgcn]+') AND length(sequence) = length
    WINDOW longest_first AS (PARTITION BY file_path ORDER BY length DESC, record_id)
)
SELECT
    file_path,
    count(*) AS n_contigs,
    sum(length)::BIGINT AS total_bases,
    max(length) AS longest,
    max(length) FILTER (reached) AS n50,
    min(place) FILTER (reached) AS l50,
    sum(length(regexp_replace(sequence, '[^GCgc]', '', 'g')))
        / nullif(sum(length(regexp_replace(sequence, '[Nn]', '', 'g'))), 0) AS gc_fraction,
    sum(len(regexp_extract_all(sequence, '[Nn]+')))::BIGINT AS n_gaps
FROM ranked
GROUP BY file_path
