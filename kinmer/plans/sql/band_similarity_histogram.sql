-- The pairs of similar length, counted by whole percent of similarity.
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
)
SELECT coalesce(100 * shared // total, 0)::INT AS similarity_percent, count(*) AS pair_count,
       (sum(count(*)) OVER (ORDER BY similarity_percent DESC))::BIGINT AS pairs_at_least
FROM band LEFT JOIN scores USING (a, b)
GROUP BY similarity_percent
