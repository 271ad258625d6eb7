-- The connected components of both sets under links of similarity 0.5 or more.
WITH RECURSIVE proteins AS (SELECT 'left' AS side, * FROM left_proteins UNION SELECT 'right', * FROM right_proteins),
nodes AS (SELECT *, row_number() OVER (ORDER BY side, reference_name) AS id FROM proteins),
held AS (
    SELECT id, len(kmers) AS size, unnest(kmers) AS kmer
    FROM (SELECT id,
                 list_distinct(flatten([regexp_extract_all(sequence[i:], '(?s).{3}') FOR i IN range(1, 4)])) AS kmers
          FROM nodes)
),
scores AS (
    SELECT a.id AS a, b.id AS b, count(*) AS shared, a.size + b.size - shared AS total, shared / total AS similarity
    FROM held a JOIN held b USING (kmer)
    GROUP BY a.id, b.id, a.size, b.size
),
links AS MATERIALIZED (SELECT a, b FROM scores WHERE 2 * shared >= total),
reachable AS (SELECT id, id AS other FROM nodes UNION SELECT id, b FROM reachable JOIN links ON a = other),
families AS (SELECT id, min(other) AS family FROM reachable GROUP BY id)
SELECT member.side, member.reference_name, head.side AS family_side, head.reference_name AS family_name,
       count(*) OVER (PARTITION BY family) AS family_size,
       count(DISTINCT member.side) OVER (PARTITION BY family) = 2 AS in_both_sides
FROM families JOIN nodes member USING (id) JOIN nodes head ON head.id = family
