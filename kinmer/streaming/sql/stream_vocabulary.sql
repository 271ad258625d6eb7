-- Each submitted 3-mer's submission count and first appearance.
WITH submissions AS (SELECT DISTINCT submission_id AS id, * EXCLUDE (submission_id) FROM protein_submissions),
submitted AS (
    SELECT DISTINCT id,
           unnest(flatten([regexp_extract_all(sequence[i:], '(?s).{3}') FOR i IN range(1, 4)])) AS kmer
    FROM submissions
)
SELECT kmer, count(*) AS submission_count, min(submitted_at) AS first_submitted_at
FROM submitted JOIN submissions USING (id)
GROUP BY kmer
