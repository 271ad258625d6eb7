-- The best matches for k from 2 to 5, compared with those for k = 3.
WITH lefts AS (SELECT DISTINCT reference_name AS id, sequence FROM left_proteins),
rights AS (SELECT DISTINCT reference_name AS id, sequence FROM right_proteins),
left_sets AS (
    SELECT id, k, length(sequence) AS size,
           list_distinct(flatten([regexp_extract_all(sequence[i:], '(?s)' || repeat('.', k))
                                  FOR i IN range(1, k + 1)])) AS kmers
    FROM lefts, range(2, 6) lengths(k)
),
right_sets AS (
    SELECT id, k, length(sequence) AS size,
           list_distinct(flatten([regexp_extract_all(sequence[i:], '(?s)' || repeat('.', k))
                                  FOR i IN range(1, k + 1)])) AS kmers
    FROM rights, range(2, 6) lengths(k)
),
band AS (
    SELECT l.k, l.id AS a, r.id AS b, len(list_intersect(l.kmers, r.kmers)) AS shared,
           shared / greatest(len(l.kmers) + len(r.kmers) - shared, 1) AS similarity
    FROM left_sets l JOIN right_sets r ON l.k = r.k AND 10 * abs(l.size - r.size) < l.size
),
best AS (SELECT * FROM band QUALIFY row_number() OVER (PARTITION BY k, a ORDER BY similarity DESC, b) = 1)
SELECT k::INT AS k, a AS left_id, b AS right_id, similarity AS jaccard_similarity,
       b = max(b) FILTER (k = 3) OVER (PARTITION BY a) AS same_as_default
FROM best
