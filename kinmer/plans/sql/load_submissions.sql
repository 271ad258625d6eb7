-- Each submission's cleaned sequence, and whether it is loaded or why not.
WITH submissions AS (SELECT DISTINCT submission_id AS id, * EXCLUDE (submission_id) FROM protein_submissions),
cleaned AS (
    SELECT id, organism_id, regexp_replace(sequence, '[ \t\r\n]', '', 'g') AS compact,
           translate(compact, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS raised,
           regexp_replace(raised, '\*$', '') AS clean_sequence
    FROM submissions
)
SELECT id AS submission_id,
       CASE WHEN organism_name IS NULL THEN 'unknown_organism'
            WHEN coalesce(clean_sequence, '') = '' THEN 'no_sequence'
            WHEN regexp_matches(clean_sequence, '[^A-Z]') THEN 'bad_character'
            WHEN length(clean_sequence) < 3 THEN 'too_short'
            ELSE 'loaded' END AS status,
       clean_sequence
FROM cleaned LEFT JOIN organisms USING (organism_id)
