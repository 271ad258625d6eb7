-- How many 5-mers of the submissions occur once, twice and so on.
WITH submissions AS (SELECT DISTINCT submission_id AS id, * EXCLUDE (submission_id) FROM protein_submissions),
found AS (
    SELECT unnest(flatten([regexp_extract_all(sequence[i:], '(?s).{5}') FOR i IN range(1, 6)])) AS kmer FROM submissions
)
SELECT occurrences, count(*) AS kmer_count
FROM (SELECT count(*) AS occurrences FROM found GROUP BY kmer)
GROUP BY occurrences
