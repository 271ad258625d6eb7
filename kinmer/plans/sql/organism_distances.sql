-- The Jaccard distance between every two organisms' 9-mer sets.
WITH held AS (
    SELECT DISTINCT organism_id,
           unnest(flatten([regexp_extract_all(sequence[i:], '(?s).{9}') FOR i IN range(1, 10)])) AS kmer
    FROM protein_submissions
    WHERE organism_id IS NOT NULL
),
sizes AS (SELECT organism_id, count(*) AS size FROM held GROUP BY organism_id),
common AS (
    SELECT a.organism_id AS first, b.organism_id AS second, count(*) AS kmers
    FROM held a JOIN held b USING (kmer)
    GROUP BY ALL
)
SELECT a.organism_id AS organism_a, b.organism_id AS organism_b, coalesce(kmers, 0) AS shared_kmers,
       a.size + b.size - shared_kmers AS union_kmers, 1 - shared_kmers / union_kmers AS jaccard_distance
FROM sizes a
JOIN sizes b ON a.organism_id < b.organism_id
LEFT JOIN common ON first = a.organism_id AND second = b.organism_id
