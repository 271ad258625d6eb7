-- Each document's most similar document of similar length from another source.
WITH texts AS (
    SELECT doc_id, source, length(text) AS size,
           list_distinct(flatten([regexp_extract_all(text[i:], '(?s).{3}') FOR i IN range(1, 4)])) AS kmers
    FROM documents
),
band AS (
    SELECT a.doc_id, b.doc_id AS match_id, len(list_intersect(a.kmers, b.kmers)) AS shared,
           shared / greatest(len(a.kmers) + len(b.kmers) - shared, 1) AS jaccard_similarity
    FROM texts a JOIN texts b ON 10 * abs(a.size - b.size) < a.size AND a.source IS DISTINCT FROM b.source
)
SELECT doc_id, match_id, jaccard_similarity
FROM band
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY jaccard_similarity DESC, match_id) = 1
