-- The number of right proteins of similar length for each left protein.
WITH lefts AS (SELECT DISTINCT reference_name AS id, sequence FROM left_proteins),
rights AS (SELECT DISTINCT reference_name AS id, sequence FROM right_proteins)
SELECT l.id AS left_id, length(l.sequence)::INT AS sequence_length, count(r.id) AS partner_count
FROM lefts l LEFT JOIN rights r ON 10 * abs(length(l.sequence) - length(r.sequence)) < length(l.sequence)
GROUP BY ALL
