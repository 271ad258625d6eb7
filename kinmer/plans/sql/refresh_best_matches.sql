-- Each left protein's best match before and after the revisions, from two full searches.
WITH lefts AS (SELECT DISTINCT reference_name AS id, sequence FROM left_proteins),
rights AS (SELECT DISTINCT reference_name AS id, sequence FROM right_proteins),
left_kmers AS (
    SELECT id, len(kmers) AS size, unnest(kmers) AS kmer
    FROM (SELECT id,
                 list_distinct(flatten([regexp_extract_all(sequence[i:], '(?s).{3}') FOR i IN range(1, 4)])) AS kmers
          FROM lefts)
),
right_kmers AS (
    SELECT id, len(kmers) AS size, unnest(kmers) AS kmer
    FROM (SELECT id,
                 list_distinct(flatten([regexp_extract_all(sequence[i:], '(?s).{3}') FOR i IN range(1, 4)])) AS kmers
          FROM rights)
),
scores AS (
    SELECT a.id AS a, b.id AS b, count(*) AS shared, a.size + b.size - shared AS total, shared / total AS similarity
    FROM left_kmers a JOIN right_kmers b USING (kmer)
    GROUP BY a.id, b.id, a.size, b.size
),
band AS (
    SELECT l.id AS a, r.id AS b, coalesce(similarity, 0) AS similarity
    FROM lefts l
    JOIN rights r ON 10 * abs(length(l.sequence) - length(r.sequence)) < length(l.sequence)
    LEFT JOIN scores ON a = l.id AND b = r.id
),
best AS (SELECT * FROM band QUALIFY row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) = 1),
deciding AS (
    SELECT *
    FROM protein_revisions
    WHERE change_kind IN ('put', 'withdraw')
    QUALIFY row_number() OVER (PARTITION BY reference_name ORDER BY issued_at DESC, revision_id DESC) = 1
),
revised AS (
    SELECT reference_name, change_kind IS DISTINCT FROM 'withdraw' AS is_live, description, revision_id,
           CASE WHEN revision_id IS NULL THEN r.sequence WHEN is_live THEN deciding.sequence END AS sequence
    FROM (SELECT DISTINCT * FROM right_proteins) r FULL JOIN deciding USING (reference_name)
),
live AS (SELECT reference_name AS id, sequence FROM revised WHERE is_live),
live_kmers AS (
    SELECT id, len(kmers) AS size, unnest(kmers) AS kmer
    FROM (SELECT id,
                 list_distinct(flatten([regexp_extract_all(sequence[i:], '(?s).{3}') FOR i IN range(1, 4)])) AS kmers
          FROM live)
),
new_scores AS (
    SELECT a.id AS a, b.id AS b, count(*) AS shared, a.size + b.size - shared AS total, shared / total AS similarity
    FROM left_kmers a JOIN live_kmers b USING (kmer)
    GROUP BY a.id, b.id, a.size, b.size
),
new_band AS (
    SELECT l.id AS a, r.id AS b, coalesce(similarity, 0) AS similarity
    FROM lefts l
    JOIN live r ON 10 * abs(length(l.sequence) - length(r.sequence)) < length(l.sequence)
    LEFT JOIN new_scores ON a = l.id AND b = r.id
),
new_best AS (SELECT * FROM new_band QUALIFY row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) = 1)
SELECT a AS left_id, best.b AS old_right_id, new_best.b AS right_id, new_best.similarity AS jaccard_similarity
FROM best FULL JOIN new_best USING (a)
