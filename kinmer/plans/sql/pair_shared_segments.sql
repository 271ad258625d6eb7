-- Maximal identical segments of 12 or more characters: runs of equal 12-mers along a diagonal.
WITH lefts AS (SELECT DISTINCT reference_name AS id, sequence FROM left_proteins),
rights AS (SELECT DISTINCT reference_name AS id, sequence FROM right_proteins),
pairs AS (
    SELECT pair_id, is_homolog, l.sequence AS a, r.sequence AS b
    FROM candidate_pairs JOIN lefts l ON l.id = left_name JOIN rights r ON r.id = right_name
),
left_seeds AS (
    SELECT pair_id, unnest(range(1, length(a) - 10)) AS place,
           unnest([substring(a, i, 12) FOR i IN range(1, length(a) - 10)]) AS seed
    FROM pairs
),
right_seeds AS (
    SELECT pair_id, unnest(range(1, length(b) - 10)) AS place,
           unnest([substring(b, i, 12) FOR i IN range(1, length(b) - 10)]) AS seed
    FROM pairs
),
hits AS (
    SELECT pair_id, l.place AS i, r.place AS j,
           l.place - row_number() OVER (PARTITION BY pair_id, l.place - r.place ORDER BY l.place) AS run
    FROM left_seeds l JOIN right_seeds r USING (pair_id, seed)
)
SELECT pair_id, min(i)::INT AS left_start, min(j)::INT AS right_start, (count(*) + 11)::INT AS segment_length
FROM hits
GROUP BY pair_id, i - j, run
