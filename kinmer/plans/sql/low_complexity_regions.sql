-- Stretches covered by 20-character windows with at most 8 distinct 3-mers.
WITH submissions AS (SELECT DISTINCT submission_id AS id, * EXCLUDE (submission_id) FROM protein_submissions),
windows AS (
    SELECT id, unnest(range(1, length(sequence) - 18)) AS place,
           unnest([substring(sequence, i, 20) FOR i IN range(1, length(sequence) - 18)]) AS text
    FROM submissions
),
simple AS (
    SELECT id, place, coalesce(place - lag(place) OVER (PARTITION BY id ORDER BY place) > 20, true) AS opens
    FROM windows
    WHERE list_unique([substring(text, i, 3) FOR i IN range(1, 19)]) <= 8
),
regions AS (
    SELECT id, min(place)::INT AS start_pos, (max(place) + 19)::INT AS end_pos
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY id ORDER BY place) AS region FROM simple)
    GROUP BY id, region
)
SELECT id AS submission_id, start_pos, end_pos, substring(sequence, start_pos, end_pos - start_pos + 1) AS region_text
FROM regions JOIN submissions USING (id)
