-- The exact scores and the length test of every candidate pair.
WITH lefts AS (SELECT DISTINCT reference_name AS id, sequence FROM left_proteins),
rights AS (SELECT DISTINCT reference_name AS id, sequence FROM right_proteins),
pairs AS (
    SELECT pair_id, is_homolog, l.sequence AS a, r.sequence AS b
    FROM candidate_pairs JOIN lefts l ON l.id = left_name JOIN rights r ON r.id = right_name
),
scores AS (
    SELECT *, coalesce(list_distinct(flatten([regexp_extract_all(a[i:], '(?s).{3}')
                                              FOR i IN range(1, 4)])), []) AS a_set,
           coalesce(list_distinct(flatten([regexp_extract_all(b[i:], '(?s).{3}') FOR i IN range(1, 4)])), []) AS b_set,
           len(list_intersect(a_set, b_set)) AS shared, len(a_set) + len(b_set) - shared AS total,
           shared / greatest(total, 1) AS similarity
    FROM pairs
)
SELECT pair_id, shared::INT AS shared_kmers, total::INT AS union_kmers,
       similarity AS jaccard_similarity, 1 - similarity AS jaccard_distance,
       CASE WHEN shared IS NOT NULL THEN coalesce(10 * abs(length(a) - length(b)) < length(a), false) END AS in_band
FROM candidate_pairs LEFT JOIN scores USING (pair_id)
