WITH files AS (
    SELECT
        upload_id,
        count(line_id) AS n_lines,
        concat(header, chr(10), string_agg(line || chr(10), '' ORDER BY line_id)) AS content
    FROM uploads
    LEFT JOIN upload_lines USING (upload_id)
    GROUP BY upload_id, header
)
SELECT upload_id, n_lines, strlen(content) AS n_bytes, sha256(content) AS sha256 FROM files
