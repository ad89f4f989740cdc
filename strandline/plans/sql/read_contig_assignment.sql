WITH sequences AS (
    SELECT true AS is_read, file_path, record_id, upper(sequence) AS letters
    FROM seq_reads
    WHERE regexp_full_match(sequence, '[ATGCNatgcn]*')
      AND length(sequence) = length
      AND len(quality_scores) = length
    UNION
    SELECT false, file_path, record_id, upper(sequence)
    FROM contigs
    WHERE regexp_full_match(sequence, '[ATGCNatgcn]*') AND length(sequence) = length
), words AS (
    SELECT * EXCLUDE letters, substr(letters, unnest(range(1, length(letters) - 29)), 31) AS word
    FROM sequences
), kmers AS (
    SELECT DISTINCT * EXCLUDE word, least(word, reverse(translate(word, 'ACGT', 'TGCA'))) AS kmer
    FROM words
    WHERE NOT contains(word, 'N')
), scores AS (
    SELECT
        r.file_path,
        r.record_id,
        c.file_path AS contig_path,
        c.record_id AS contig_record_id,
        count(*) AS score
    FROM kmers r JOIN kmers c USING (kmer)
    WHERE r.is_read AND NOT c.is_read
    GROUP BY ALL
), best AS (
    SELECT *, count(*) OVER (PARTITION BY file_path, record_id, score) AS n_tied
    FROM scores
    QUALIFY row_number() OVER (
        PARTITION BY file_path, record_id ORDER BY score DESC, contig_path, contig_record_id
    ) = 1
)
SELECT
    file_path,
    record_id,
    contig_path,
    contig_record_id,
    coalesce(score, 0) AS n_shared,
    coalesce(n_tied, 0) AS n_best
FROM sequences LEFT JOIN best USING (file_path, record_id)
WHERE is_read
