WITH reads AS (
    SELECT DISTINCT file_path, record_id, upper(sequence) AS letters
    FROM seq_reads
    WHERE regexp_full_match(sequence, '[ATGCNatgcn]*')
      AND length(sequence) = length
      AND len(quality_scores) = length
), words AS (
    SELECT substr(letters, unnest(range(1, length(letters) - 19)), 21) AS word FROM reads
), kmers AS (
    SELECT count(*) AS multiplicity
    FROM words
    WHERE NOT contains(word, 'N')
    GROUP BY least(word, reverse(translate(word, 'ACGT', 'TGCA')))
)
SELECT multiplicity, count(*) AS n_kmers FROM kmers GROUP BY multiplicity
