-- The clade with the most marker 9-mers in each submission of a missing or unlisted organism.
WITH held AS (
    SELECT DISTINCT organism_id,
           unnest(flatten([regexp_extract_all(sequence[i:], '(?s).{9}') FOR i IN range(1, 10)])) AS kmer
    FROM protein_submissions
    WHERE organism_id IS NOT NULL
),
markers AS (
    SELECT kmer, min(clade) AS clade
    FROM held JOIN organisms USING (organism_id)
    GROUP BY kmer
    HAVING count(organisms.clade) >= 3 AND count(DISTINCT organisms.clade) = 1
),
submissions AS (SELECT DISTINCT submission_id AS id, * EXCLUDE (submission_id) FROM protein_submissions),
unplaced AS (
    SELECT DISTINCT id,
           unnest(flatten([regexp_extract_all(sequence[i:], '(?s).{9}') FOR i IN range(1, 10)])) AS kmer
    FROM submissions ANTI JOIN organisms USING (organism_id)
)
SELECT id AS submission_id, clade, count(*) AS votes, (sum(count(*)) OVER (PARTITION BY id))::BIGINT AS marker_count
FROM unplaced JOIN markers USING (kmer)
GROUP BY id, clade
QUALIFY row_number() OVER (PARTITION BY id ORDER BY votes DESC, clade) = 1
