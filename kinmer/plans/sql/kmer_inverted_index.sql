-- The right proteins that hold each 5-mer.
WITH rights AS (SELECT DISTINCT reference_name AS id, sequence FROM right_proteins),
found AS (
    SELECT id, unnest(flatten([regexp_extract_all(sequence[i:], '(?s).{5}') FOR i IN range(1, 6)])) AS kmer FROM rights
)
SELECT kmer, list_sort(list_distinct(list(id))) AS reference_names,
       count(DISTINCT id) AS protein_count, count(*) AS occurrence_count
FROM found
GROUP BY kmer
