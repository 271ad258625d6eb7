-- Reciprocal best matches with the same-species proteins that are at least as close.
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
band AS (
    SELECT l.id AS a, r.id AS b, coalesce(similarity, 0) AS similarity
    FROM lefts l
    JOIN rights r ON 10 * abs(length(l.sequence) - length(r.sequence)) < length(l.sequence)
    LEFT JOIN scores ON a = l.id AND b = r.id
),
best AS (SELECT * FROM band QUALIFY row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) = 1),
best_backwards AS (
    SELECT a, b
    FROM scores JOIN lefts l ON l.id = a JOIN rights r ON r.id = b
    WHERE 10 * abs(length(l.sequence) - length(r.sequence)) < length(r.sequence)
    QUALIFY row_number() OVER (PARTITION BY b ORDER BY similarity DESC, a) = 1
),
anchors AS (
    SELECT a AS left_id, b AS right_id, similarity AS bar
    FROM best JOIN best_backwards USING (a, b)
    WHERE similarity > 0.1
),
within_left AS (
    SELECT a.id AS a, b.id AS b, count(*) AS shared, a.size + b.size - shared AS total, shared / total AS similarity
    FROM left_kmers a JOIN left_kmers b USING (kmer)
    GROUP BY a.id, b.id, a.size, b.size
),
within_right AS (
    SELECT a.id AS a, b.id AS b, count(*) AS shared, a.size + b.size - shared AS total, shared / total AS similarity
    FROM right_kmers a JOIN right_kmers b USING (kmer)
    GROUP BY a.id, b.id, a.size, b.size
)
SELECT left_id, right_id, 'left' AS side, b AS reference_name, similarity AS anchor_similarity
FROM anchors JOIN within_left ON a = left_id AND similarity >= bar
UNION ALL
SELECT left_id, right_id, 'right', b, similarity
FROM anchors JOIN within_right ON a = right_id AND similarity >= bar
