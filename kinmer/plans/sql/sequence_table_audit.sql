-- Counts of both tables' rows and of their unusable or unusual sequences.
WITH proteins AS (SELECT 'left' AS side, * FROM left_proteins UNION SELECT 'right', * FROM right_proteins),
stored AS (
    SELECT 'left' AS side, count(*) AS row_count FROM left_proteins
    UNION ALL
    SELECT 'right', count(*) FROM right_proteins
)
SELECT side, row_count, count(reference_name) AS protein_count,
       count(reference_name) - count(sequence) AS null_sequences,
       count(*) FILTER (length(sequence) < 3) AS short_sequences,
       count(*) FILTER (translate(sequence, 'ACDEFGHIKLMNPQRSTVWY', '') <> '') AS nonstandard_sequences,
       count(DISTINCT sequence) AS distinct_sequences,
       coalesce(sum(length(sequence)), 0)::BIGINT AS total_length, max(length(sequence))::INT AS max_length
FROM stored LEFT JOIN proteins USING (side)
GROUP BY side, row_count
