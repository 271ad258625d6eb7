-- The right proteins after each name's deciding revision.
WITH deciding AS (
    SELECT *
    FROM protein_revisions
    WHERE change_kind IN ('put', 'withdraw')
    QUALIFY row_number() OVER (PARTITION BY reference_name ORDER BY issued_at DESC, revision_id DESC) = 1
),
revised AS (
    SELECT reference_name, change_kind IS DISTINCT FROM 'withdraw' AS is_live, description, revision_id,
           CASE WHEN revision_id IS NULL THEN r.sequence WHEN is_live THEN deciding.sequence END AS sequence
    FROM (SELECT DISTINCT * FROM right_proteins) r FULL JOIN deciding USING (reference_name)
)
SELECT reference_name, sequence, description, revision_id FROM revised WHERE is_live
