-- How well each whole-percent threshold agrees with the curators' verdicts.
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
calls AS (
    SELECT cutoff::INT AS cutoff_percent,
           count(*) FILTER (100 * shared > cutoff * total AND is_homolog) AS true_positives,
           count(*) FILTER (100 * shared > cutoff * total AND NOT is_homolog) AS false_positives,
           count(*) FILTER (100 * shared <= cutoff * total AND is_homolog) AS false_negatives,
           2 * true_positives / greatest(2 * true_positives + false_positives + false_negatives, 1) AS f1
    FROM range(100) cutoffs(cutoff) LEFT JOIN scores ON true
    GROUP BY cutoff
)
SELECT *, row_number() OVER (ORDER BY f1 DESC, cutoff_percent) = 1 AS is_best FROM calls
