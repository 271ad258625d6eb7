-- 9-mers seen in three or more organisms of one clade and in no other clade.
WITH held AS (
    SELECT DISTINCT organism_id,
           unnest(flatten([regexp_extract_all(sequence[i:], '(?s).{9}') FOR i IN range(1, 10)])) AS kmer
    FROM protein_submissions
    WHERE organism_id IS NOT NULL
)
SELECT kmer, min(clade) AS clade, count(*)::INT AS organism_count
FROM held JOIN organisms USING (organism_id)
WHERE organisms.clade IS NOT NULL
GROUP BY kmer
HAVING count(*) >= 3 AND count(DISTINCT organisms.clade) = 1
