-- Integer codes for status texts: the 29 known codes first, then the rest, each sorted.
WITH g AS (SELECT json_extract_string(new_image, '$.FK_OrderStatusId.S') AS status, count(*) AS records FROM milestone_changes
           WHERE json_extract_string(new_image, '$.FK_OrderStatusId.S') IS NOT NULL GROUP BY ALL),
k AS (SELECT *, status IN ('APU','SER','COB','AAG','REF','APL','WEB','AAO','AAD','SOS','SDE','DGW','TTC','NEW','SRS','TPC','PUP',
                           'OFD','CAN','OSD','RCS','ADL','LOD','DEL','ED','APD','DAR','HAW','DAS') AS known FROM g)
SELECT status, known, CAST(row_number() OVER (ORDER BY known DESC, status COLLATE "binary") - 1 AS INTEGER) AS code, records FROM k
