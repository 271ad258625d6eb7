-- Each protein as a sparse binary vector over the shared vocabulary.
WITH proteins AS (SELECT 'left' AS side, * FROM left_proteins UNION SELECT 'right', * FROM right_proteins),
held AS (
    SELECT DISTINCT side, reference_name,
           unnest(flatten([regexp_extract_all(sequence[i:], '(?s).{3}') FOR i IN range(1, 4)])) AS kmer
    FROM proteins
),
vocabulary AS (SELECT kmer, (row_number() OVER (ORDER BY kmer) - 1)::INT AS kmer_index FROM held GROUP BY kmer)
SELECT side, reference_name, (SELECT count(*) FROM vocabulary)::INT AS dimension,
       coalesce(list(kmer_index ORDER BY kmer_index) FILTER (kmer_index IS NOT NULL), []) AS indices
FROM proteins LEFT JOIN held USING (side, reference_name) LEFT JOIN vocabulary USING (kmer)
GROUP BY side, reference_name
