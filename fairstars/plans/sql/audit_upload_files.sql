WITH lines AS (
    SELECT *, ts IS NULL OR (rating IS NULL AND NOT regexp_full_match(fields[3], '\s*[+-]?(NaN|Infinity)\s*')) AS is_bad
    FROM upload_fields
),
files AS (
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (is_bad) AS n_malformed,
        min(line_id) FILTER (is_bad) AS first_bad_line_id, list(line ORDER BY line) AS content
    FROM lines GROUP BY file_name
)
SELECT * EXCLUDE (content), nullif(min(file_name) OVER (PARTITION BY content), file_name) AS copy_of FROM files
