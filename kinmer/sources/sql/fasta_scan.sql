-- One row per record of the unpacked FASTA lines.
WITH lines AS (
    SELECT file_name, line_no, text, starts_with(text, '>') AS is_header,
           max(CASE WHEN is_header THEN line_no END) OVER (PARTITION BY file_name ORDER BY line_no) AS opened_at,
           CASE WHEN NOT is_header THEN regexp_replace(text, '[ \t\r\n]', '', 'g') END AS residues
    FROM (SELECT DISTINCT file_name, line_no, coalesce(line_text, '') AS text FROM fasta_lines)
),
records AS (
    SELECT file_name, opened_at, max(text) FILTER (is_header) AS header,
           regexp_extract(header, '^>([^ \t\r\n]*)', 1) AS name,
           coalesce(string_agg(residues, '' ORDER BY line_no), '') AS sequence
    FROM lines
    WHERE opened_at IS NOT NULL
    GROUP BY file_name, opened_at
)
SELECT file_name, opened_at AS line_no, name AS reference_name,
       nullif(trim(substring(header, length(name) + 2), e' \t\r\n'), '') AS description, sequence
FROM records
