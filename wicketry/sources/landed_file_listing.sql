-- Files currently in the landing area: the latest version of each whole file,
-- and each JSON Lines export with its size (UTF-8 bytes plus one line break per line).
SELECT file_path, size_bytes, last_modified
FROM (
  SELECT file_path, size_bytes, last_modified,
         row_number() OVER (PARTITION BY file_path ORDER BY last_modified DESC) AS rn
  FROM match_files
) AS versions
WHERE rn = 1
UNION ALL
SELECT file_path, CAST(sum(strlen(line) + 1) AS BIGINT) AS size_bytes, max(last_modified) AS last_modified
FROM match_lines
GROUP BY file_path
