-- The longest isoform of each gene.
WITH proteins AS (SELECT 'left' AS side, * FROM left_proteins UNION SELECT 'right', * FROM right_proteins),
isoforms AS (
    SELECT side, reference_name, regexp_replace(description, ' isoform X?[0-9]+$', '') AS gene,
           coalesce(length(sequence), 0)::INT AS sequence_length
    FROM proteins
)
SELECT *, count(*) OVER same_gene AS isoform_count
FROM isoforms
WINDOW same_gene AS (PARTITION BY side, gene, CASE WHEN gene IS NULL THEN reference_name END)
QUALIFY row_number() OVER (same_gene ORDER BY sequence_length DESC, reference_name) = 1
