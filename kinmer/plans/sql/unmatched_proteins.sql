-- Proteins to which nothing in the other set is similar above chance.
WITH lefts AS (SELECT DISTINCT reference_name AS id, sequence FROM left_proteins),
rights AS (SELECT DISTINCT reference_name AS id, sequence FROM right_proteins),
left_kmers AS (
    SELECT id, len(kmers) AS size, unnest(kmers) AS kmer
    FROM (SELECT id,
                 list_distinct(flatten([regexp_extract_all(sequence[i:], '(?s).{3}') FOR i IN range(1, 4)])) AS kmers
          FROM lefts)
),
right_kmers AS (
    SELECT id, len(kmers) AS size, unnest(kmers) AS kmer
    FROM (SELECT id,
                 list_distinct(flatten([regexp_extract_all(sequence[i:], '(?s).{3}') FOR i IN range(1, 4)])) AS kmers
          FROM rights)
),
scores AS (
    SELECT a.id AS a, b.id AS b, count(*) AS shared, a.size + b.size - shared AS total, shared / total AS similarity
    FROM left_kmers a JOIN right_kmers b USING (kmer)
    GROUP BY a.id, b.id, a.size, b.size
),
unmatched AS (
    SELECT 'left' AS side, * FROM lefts WHERE id NOT IN (SELECT a FROM scores WHERE 10 * shared > total)
    UNION ALL
    SELECT 'right', * FROM rights WHERE id NOT IN (SELECT b FROM scores WHERE 10 * shared > total)
)
SELECT side, id AS reference_name, length(sequence)::INT AS sequence_length,
       coalesce(list_unique(flatten([regexp_extract_all(sequence[i:], '(?s).{3}')
                                     FOR i IN range(1, 4)])), 0)::INT AS kmer_count
FROM unmatched
