-- The distinct 3-mers of both sets, numbered in order.
WITH proteins AS (SELECT 'left' AS side, * FROM left_proteins UNION SELECT 'right', * FROM right_proteins),
held AS (
    SELECT DISTINCT side, reference_name,
           unnest(flatten([regexp_extract_all(sequence[i:], '(?s).{3}') FOR i IN range(1, 4)])) AS kmer
    FROM proteins
),
vocabulary AS (SELECT kmer, (row_number() OVER (ORDER BY kmer) - 1)::INT AS kmer_index FROM held GROUP BY kmer)
SELECT * FROM vocabulary
