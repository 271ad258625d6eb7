-- The organisms and clades that submitted a close relative of each right protein.
WITH submissions AS (SELECT DISTINCT submission_id AS id, * EXCLUDE (submission_id) FROM protein_submissions),
rights AS (SELECT DISTINCT reference_name AS id, sequence FROM right_proteins),
submitted_kmers AS (
    SELECT id, len(kmers) AS size, unnest(kmers) AS kmer
    FROM (SELECT id,
                 list_distinct(flatten([regexp_extract_all(sequence[i:], '(?s).{3}') FOR i IN range(1, 4)])) AS kmers
          FROM submissions)
),
right_kmers AS (
    SELECT id, len(kmers) AS size, unnest(kmers) AS kmer
    FROM (SELECT id,
                 list_distinct(flatten([regexp_extract_all(sequence[i:], '(?s).{3}') FOR i IN range(1, 4)])) AS kmers
          FROM rights)
),
scores AS (
    SELECT a.id AS a, b.id AS b, count(*) AS shared, a.size + b.size - shared AS total, shared / total AS similarity
    FROM right_kmers a JOIN submitted_kmers b USING (kmer)
    GROUP BY a.id, b.id, a.size, b.size
),
profiles AS (
    SELECT a, list_sort(list(DISTINCT organism_id)) AS organism_ids, count(DISTINCT clade) AS clades
    FROM scores JOIN submissions ON id = b JOIN organisms USING (organism_id)
    WHERE 2 * shared >= total
    GROUP BY a
)
SELECT id AS right_id, coalesce(organism_ids, []) AS organism_ids, coalesce(clades, 0)::INT AS clade_count
FROM rights LEFT JOIN profiles ON a = id
