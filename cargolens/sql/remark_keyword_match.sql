-- Hold mentions, first 'damaged' position and a leading quote in every non-null remark.
SELECT file_path, line_no, contains(lower(remarks), 'hold') AS has_hold,
       CAST(len(regexp_extract_all(remarks, '(?i)hold')) AS INTEGER) AS hold_count,
       CAST(instr(remarks, 'damaged') - 1 AS INTEGER) AS damage_pos,
       starts_with(remarks, '"') AS starts_quote
FROM feed_rows WHERE remarks IS NOT NULL
