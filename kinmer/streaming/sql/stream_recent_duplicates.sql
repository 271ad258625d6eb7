-- The closest near copy that a submission's organism sent in the 24 hours before it.
WITH submissions AS (SELECT DISTINCT submission_id AS id, * EXCLUDE (submission_id) FROM protein_submissions),
sets AS (
    SELECT id, organism_id, epoch_us(submitted_at) AS sent,
           list_distinct(flatten([regexp_extract_all(sequence[i:], '(?s).{3}') FOR i IN range(1, 4)])) AS kmers
    FROM submissions
    WHERE organism_id IS NOT NULL AND submitted_at IS NOT NULL
),
recent AS (
    SELECT a.id AS a, b.id AS b, len(list_intersect(a.kmers, b.kmers)) AS shared,
           shared / greatest(len(a.kmers) + len(b.kmers) - shared, 1) AS similarity
    FROM sets a JOIN sets b USING (organism_id)
    WHERE (b.sent, b.id) < (a.sent, a.id) AND a.sent - b.sent <= 86400000000
),
best AS (SELECT * FROM recent QUALIFY row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) = 1)
SELECT id AS submission_id, b AS earlier_id, similarity AS jaccard_similarity
FROM sets LEFT JOIN best ON a = id AND similarity >= 0.8
