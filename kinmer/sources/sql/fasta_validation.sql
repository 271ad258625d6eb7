-- The faults of each unpacked FASTA file.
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
),
files AS (
    SELECT file_name, count(*) FILTER (opened_at IS NULL AND residues <> '') AS stray_lines
    FROM lines
    GROUP BY file_name
),
named AS (SELECT *, count(*) OVER (PARTITION BY file_name, name) AS uses FROM records)
SELECT file_name, count(name) AS record_count, stray_lines,
       count(*) FILTER (name = '') AS nameless_records, count(*) FILTER (sequence = '') AS empty_records,
       count(DISTINCT name) FILTER (name <> '' AND uses > 1) AS repeated_names,
       count(*) FILTER (regexp_matches(sequence, '[^A-Z*]')) AS nonstandard_records,
       record_count > 0
           AND stray_lines + nameless_records + empty_records + repeated_names + nonstandard_records = 0 AS is_valid
FROM files LEFT JOIN named USING (file_name)
GROUP BY file_name, stray_lines
