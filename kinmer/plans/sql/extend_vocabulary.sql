-- The vocabulary of the two sets, followed by the submitted 3-mers that it lacks in order of arrival.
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
),
unseen AS (
    SELECT kmer, min(received_at) AS added_at
    FROM submitted JOIN submissions USING (id) ANTI JOIN vocabulary USING (kmer)
    GROUP BY kmer
)
SELECT kmer, kmer_index, NULL AS added_at FROM vocabulary
UNION ALL
SELECT kmer, ((SELECT count(*) FROM vocabulary) + row_number() OVER (ORDER BY added_at, kmer) - 1)::INT, added_at
FROM unseen
