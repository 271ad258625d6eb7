-- The FASTA record of each submission, in lines of 80 characters.
WITH cleaned AS (
    SELECT DISTINCT submission_id, organism_id, regexp_replace(sequence, '[ \t\r\n>]', '', 'g') AS residues
    FROM protein_submissions
)
SELECT submission_id, coalesce(organism_id::VARCHAR, 'unknown') AS folder,
       '>' || submission_id || chr(10)
           || array_to_string([substring(residues, i, 80) || chr(10) FOR i IN range(1, length(residues) + 1, 80)], '')
           AS record_text
FROM cleaned
WHERE residues <> ''
