-- Each submission as a vector over the two sets' vocabulary, with a count of the 3-mers outside it.
WITH proteins AS (SELECT 'left' AS side, * FROM left_proteins UNION SELECT 'right', * FROM right_proteins),
held AS (
    SELECT DISTINCT side, reference_name,
           unnest(flatten([regexp_extract_all(sequence[i:], '(?s).{3}') FOR i IN range(1, 4)])) AS kmer
    FROM proteins
),
vocabulary AS (SELECT kmer, (row_number() OVER (ORDER BY kmer) - 1)::INT AS kmer_index FROM held GROUP BY kmer),
submissions AS (SELECT DISTINCT submission_id AS id, * EXCLUDE (submission_id) FROM protein_submissions),
submitted AS (
    SELECT DISTINCT id,
           unnest(flatten([regexp_extract_all(sequence[i:], '(?s).{3}') FOR i IN range(1, 4)])) AS kmer
    FROM submissions
)
SELECT id AS submission_id, (SELECT count(*) FROM vocabulary)::INT AS dimension,
       coalesce(list(kmer_index ORDER BY kmer_index) FILTER (kmer_index IS NOT NULL), []) AS indices,
       (count(kmer) - count(kmer_index))::INT AS unknown_count
FROM submissions LEFT JOIN submitted USING (id) LEFT JOIN vocabulary USING (kmer)
GROUP BY id
