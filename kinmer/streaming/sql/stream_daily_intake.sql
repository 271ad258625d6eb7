-- Each organism's submissions, residues, unsearchable and late rows per UTC day.
WITH submissions AS (SELECT DISTINCT submission_id AS id, * EXCLUDE (submission_id) FROM protein_submissions)
SELECT organism_id, make_timestamp(epoch_us(submitted_at))::DATE AS submitted_on, count(*) AS submission_count,
       coalesce(sum(length(sequence)), 0)::BIGINT AS residue_count,
       count(*) FILTER (coalesce(length(sequence), 0) < 3) AS unsearchable_count,
       count(*) FILTER (epoch_us(received_at) - epoch_us(submitted_at) > 86400000000) AS late_count
FROM submissions
WHERE organism_id IS NOT NULL AND submitted_at IS NOT NULL
GROUP BY organism_id, submitted_on
