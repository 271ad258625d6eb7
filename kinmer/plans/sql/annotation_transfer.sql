-- The function of each left protein's best match among the curated right proteins.
WITH lefts AS (SELECT DISTINCT reference_name AS id, sequence FROM left_proteins),
rights AS (
    SELECT reference_name AS id, sequence, min(function_class) AS function_class
    FROM right_proteins JOIN protein_labels USING (reference_name)
    WHERE side = 'right'
    GROUP BY ALL
    HAVING count(DISTINCT function_class) = 1
),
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
band AS (
    SELECT l.id AS a, r.id AS b, coalesce(similarity, 0) AS similarity
    FROM lefts l
    JOIN rights r ON 10 * abs(length(l.sequence) - length(r.sequence)) < length(l.sequence)
    LEFT JOIN scores ON a = l.id AND b = r.id
),
best AS (SELECT * FROM band QUALIFY row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) = 1)
SELECT l.id AS left_id, b AS right_id, similarity AS jaccard_similarity, function_class
FROM lefts l LEFT JOIN best ON a = l.id AND similarity > 0.1 LEFT JOIN rights r ON r.id = b
