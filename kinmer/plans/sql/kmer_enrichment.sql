-- The smoothed ratio of the shares of left and right proteins that hold each 3-mer.
WITH proteins AS (SELECT 'left' AS side, * FROM left_proteins UNION SELECT 'right', * FROM right_proteins),
held AS (
    SELECT DISTINCT side, reference_name,
           unnest(flatten([regexp_extract_all(sequence[i:], '(?s).{3}') FOR i IN range(1, 4)])) AS kmer
    FROM proteins
),
totals AS (
    SELECT count(*) FILTER (side = 'left') AS lefts, count(*) FILTER (side = 'right') AS rights
    FROM proteins
    WHERE length(sequence) >= 3
)
SELECT kmer, count(*) FILTER (side = 'left') AS left_count, count(*) FILTER (side = 'right') AS right_count,
       ((left_count + 1) / (lefts + 2)) / ((right_count + 1) / (rights + 2)) AS enrichment
FROM held, totals
GROUP BY kmer, lefts, rights
