SELECT
    residues,
    count(*) OVER copies AS n_members,
    count(DISTINCT file_path) OVER copies AS n_files,
    file_path,
    record_id,
    seq_id
FROM (SELECT DISTINCT *, rtrim(upper(sequence), '*') AS residues FROM proteins)
WHERE regexp_full_match(sequence, '[A-Za-z*_]*') AND length(sequence) = length AND residues <> ''
WINDOW copies AS (PARTITION BY residues)
QUALIFY row_number() OVER (copies ORDER BY file_path, record_id) = 1
