-- One entry per distinct submitted sequence.
SELECT min(submission_id) AS representative_id, sequence, count(DISTINCT submission_id) AS submission_count,
       list_sort(list_distinct(list(organism_id))) AS organism_ids
FROM protein_submissions
WHERE sequence <> ''
GROUP BY sequence
