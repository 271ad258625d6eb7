-- Every version of each right protein, its period of validity and its similarity to the one before.
WITH events AS (
    SELECT reference_name, sequence, change_kind, issued_at, revision_id
    FROM protein_revisions
    WHERE change_kind IN ('put', 'withdraw')
    UNION
    SELECT reference_name, sequence, 'put', NULL, NULL FROM right_proteins
),
periods AS (
    SELECT *, row_number() OVER in_order AS event_no, lead(issued_at) OVER in_order AS valid_to
    FROM events
    WINDOW in_order AS (PARTITION BY reference_name ORDER BY issued_at NULLS FIRST, revision_id)
),
sets AS (
    SELECT *, coalesce(list_distinct(flatten([regexp_extract_all(sequence[i:], '(?s).{3}')
                                              FOR i IN range(1, 4)])), []) AS kmers
    FROM periods
    WHERE change_kind = 'put'
),
versions AS (
    SELECT *, (row_number() OVER in_order)::INT AS version_no, lag(kmers) OVER in_order AS earlier
    FROM sets
    WINDOW in_order AS (PARTITION BY reference_name ORDER BY event_no)
)
SELECT reference_name, version_no, sequence, issued_at AS valid_from, valid_to,
       CASE WHEN version_no > 1
            THEN len(list_intersect(kmers, earlier)) / greatest(list_unique(kmers || earlier), 1)
       END AS previous_similarity
FROM versions
