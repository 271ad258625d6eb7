-- The sizes of both sets' vocabularies and of their overlap, for k from 1 to 7.
WITH proteins AS (SELECT 'left' AS side, * FROM left_proteins UNION SELECT 'right', * FROM right_proteins),
held AS (
    SELECT DISTINCT side, k,
           unnest(flatten([regexp_extract_all(sequence[i:], '(?s)' || repeat('.', k))
                           FOR i IN range(1, k + 1)])) AS kmer
    FROM proteins, range(1, 8) lengths(k)
)
SELECT k::INT AS k, count(*) FILTER (side = 'left') AS left_kmers, count(*) FILTER (side = 'right') AS right_kmers,
       count(kmer) - count(DISTINCT kmer) AS shared_kmers, count(DISTINCT kmer) AS vocabulary_size
FROM range(1, 8) lengths(k) LEFT JOIN held USING (k)
GROUP BY k
