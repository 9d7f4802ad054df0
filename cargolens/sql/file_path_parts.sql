-- Folder, name and the dash-separated parts of every feed file name.
WITH f AS (SELECT DISTINCT file_path FROM feed_rows),
n AS (SELECT file_path,
             CASE WHEN contains(file_path, '/') THEN regexp_extract(file_path, '^(.*)/[^/]*$', 1) END AS folder,
             CASE WHEN contains(file_path, '/') THEN regexp_extract(file_path, '/([^/]*)$', 1) ELSE file_path END AS name FROM f),
p AS (SELECT *, ends_with(name, '-diff.csv000') AS ok0, string_split(left(name, length(name) - 12), '-') AS parts FROM n)
SELECT file_path, folder, name,
       CASE WHEN ok0 AND len(parts) >= 5 THEN parts[1] END AS stage,
       CASE WHEN ok0 AND len(parts) >= 5 THEN array_to_string(parts[2:len(parts) - 3], '-') END AS kind,
       CASE WHEN ok0 AND len(parts) >= 5 THEN parts[len(parts) - 2] END AS stamp,
       CASE WHEN ok0 AND len(parts) >= 5 THEN parts[len(parts) - 1] END AS part_tag,
       CASE WHEN ok0 AND len(parts) >= 5 THEN parts[len(parts)] END AS seq
FROM p
