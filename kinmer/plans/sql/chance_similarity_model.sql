-- The similarity expected by chance, from a line fitted to the pairs judged unrelated.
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
),
sized AS (
    SELECT *, len(a_set) * len(b_set) / (len(a_set) + len(b_set)) AS x
    FROM scores
    WHERE len(a_set) > 0 AND len(b_set) > 0
),
line AS (
    SELECT regr_intercept(similarity, x) AS intercept, regr_slope(similarity, x) AS slope, count(DISTINCT x) AS sizes
    FROM sized
    WHERE NOT is_homolog
)
SELECT pair_id, similarity AS jaccard_similarity,
       CASE WHEN sizes > 1 THEN intercept + slope * x END AS chance_similarity
FROM sized, line
