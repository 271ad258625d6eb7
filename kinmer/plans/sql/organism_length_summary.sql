-- Each organism's protein count, total, median, greatest and N50 length.
WITH submissions AS (SELECT DISTINCT submission_id AS id, * EXCLUDE (submission_id) FROM protein_submissions),
lengths AS (
    SELECT organism_id, length(sequence) AS size,
           2 * sum(size) OVER (PARTITION BY organism_id ORDER BY size DESC)
               >= sum(size) OVER (PARTITION BY organism_id) AS covers_half
    FROM submissions
    WHERE size > 0
)
SELECT organism_id, organism_name, count(size) AS protein_count, coalesce(sum(size), 0)::BIGINT AS total_length,
       median(size) AS median_length, max(size)::INT AS max_length,
       (max(size) FILTER (covers_half))::INT AS n50_length
FROM organisms LEFT JOIN lengths USING (organism_id)
GROUP BY organism_id, organism_name
