-- Each submission's most similar right protein of similar length.
WITH submissions AS (SELECT DISTINCT submission_id AS id, sequence FROM protein_submissions),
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
    FROM submitted_kmers a JOIN right_kmers b USING (kmer)
    GROUP BY a.id, b.id, a.size, b.size
),
band AS (
    SELECT l.id AS a, r.id AS b, coalesce(similarity, 0) AS similarity
    FROM submissions l
    JOIN rights r ON 10 * abs(length(l.sequence) - length(r.sequence)) < length(l.sequence)
    LEFT JOIN scores ON a = l.id AND b = r.id
),
best AS (SELECT * FROM band QUALIFY row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) = 1)
SELECT a AS submission_id, b AS right_id, similarity AS jaccard_similarity FROM best
