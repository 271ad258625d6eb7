-- Best matches by the sum of the smaller 3-mer counts over the sum of the larger ones.
WITH lefts AS (SELECT DISTINCT reference_name AS id, sequence FROM left_proteins),
rights AS (SELECT DISTINCT reference_name AS id, sequence FROM right_proteins),
left_counts AS (
    SELECT id, size, kmer, count(*) AS n
    FROM (SELECT id, length(sequence) - 2 AS size,
                 unnest(flatten([regexp_extract_all(sequence[i:], '(?s).{3}') FOR i IN range(1, 4)])) AS kmer
          FROM lefts)
    GROUP BY ALL
),
right_counts AS (
    SELECT id, size, kmer, count(*) AS n
    FROM (SELECT id, length(sequence) - 2 AS size,
                 unnest(flatten([regexp_extract_all(sequence[i:], '(?s).{3}') FOR i IN range(1, 4)])) AS kmer
          FROM rights)
    GROUP BY ALL
),
scores AS (
    SELECT a.id AS a, b.id AS b, sum(least(a.n, b.n)) AS shared, shared / (a.size + b.size - shared) AS similarity
    FROM left_counts a JOIN right_counts b USING (kmer)
    GROUP BY a.id, b.id, a.size, b.size
),
band AS (
    SELECT l.id AS a, r.id AS b, coalesce(similarity, 0) AS similarity
    FROM lefts l
    JOIN rights r ON 10 * abs(length(l.sequence) - length(r.sequence)) < length(l.sequence)
    LEFT JOIN scores ON a = l.id AND b = r.id
),
best AS (SELECT * FROM band QUALIFY row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) = 1)
SELECT a AS left_id, b AS right_id, similarity AS weighted_similarity FROM best
