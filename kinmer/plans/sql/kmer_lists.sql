-- Each protein's length and its 3-mers in order.
WITH proteins AS (SELECT 'left' AS side, * FROM left_proteins UNION SELECT 'right', * FROM right_proteins)
SELECT side, reference_name, length(sequence)::INT AS sequence_length,
       coalesce([substring(sequence, i, 3) FOR i IN range(1, length(sequence) - 1)], []) AS kmers
FROM proteins
