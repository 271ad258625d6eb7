-- The families before and after the revisions, each found from scratch, and the proteins that they share.
WITH RECURSIVE deciding AS (
    SELECT *
    FROM protein_revisions
    WHERE change_kind IN ('put', 'withdraw')
    QUALIFY row_number() OVER (PARTITION BY reference_name ORDER BY issued_at DESC, revision_id DESC) = 1
),
proteins AS (
    SELECT unnest([false, true]) AS is_new, 'left:' || reference_name AS id, sequence FROM left_proteins
    UNION SELECT false, 'right:' || reference_name, sequence FROM right_proteins
    UNION SELECT true, 'right:' || reference_name, sequence FROM right_proteins ANTI JOIN deciding USING (reference_name)
    UNION SELECT true, 'right:' || reference_name, sequence FROM deciding WHERE change_kind = 'put'
),
held AS (
    SELECT is_new, id, len(kmers) AS size, unnest(kmers) AS kmer
    FROM (SELECT is_new, id,
                 list_distinct(flatten([regexp_extract_all(sequence[i:], '(?s).{3}') FOR i IN range(1, 4)])) AS kmers
          FROM proteins)
),
links AS MATERIALIZED (
    SELECT is_new, a.id AS a, b.id AS b
    FROM held a JOIN held b USING (is_new, kmer)
    GROUP BY is_new, a.id, b.id, a.size, b.size
    HAVING 3 * count(*) >= a.size + b.size
),
reachable AS (
    SELECT is_new, id, id AS other FROM proteins
    UNION SELECT r.is_new, id, b FROM reachable r JOIN links l ON l.is_new = r.is_new AND a = other
),
lineage AS (
    SELECT coalesce(min(other) FILTER (NOT is_new), 'added') AS old_family,
           coalesce(min(other) FILTER (is_new), 'removed') AS new_family
    FROM reachable
    GROUP BY id
),
flows AS (
    SELECT old_family, new_family, count(*) AS protein_count,
           (old_family <> 'added' AND new_family <> 'removed')::INT AS between_families
    FROM lineage
    GROUP BY old_family, new_family
)
SELECT old_family, new_family, protein_count,
       sum(between_families) OVER (PARTITION BY old_family) > 1 AS is_split,
       sum(between_families) OVER (PARTITION BY new_family) > 1 AS is_merge
FROM flows
