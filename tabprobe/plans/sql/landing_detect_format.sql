-- Format of every landing file from its first 20 bytes, leading white space skipped.
WITH h AS (
  SELECT file_id, path, regexp_replace(left(hex(content), 40), '^(?:20|09|0D|0A|0B|0C)+', '') AS rest
  FROM landing_files
)
SELECT file_id, path,
       CASE WHEN starts_with(rest, '504B0304') THEN 'xlsx'
            WHEN starts_with(rest, '7B') OR starts_with(rest, '5B') THEN 'json'
            ELSE 'csv' END AS format
FROM h
