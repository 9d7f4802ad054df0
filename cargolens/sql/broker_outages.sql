-- Unbroken runs of failed receipts that concern three messages or more.
WITH r AS (
  SELECT *, outcome IS NOT DISTINCT FROM 'accepted' AS ok, row(file_path, message_kind, file_nbr, line_no) AS message,
         count(*) FILTER (WHERE outcome = 'accepted') OVER (ORDER BY received_at, receipt_id ROWS UNBOUNDED PRECEDING) AS run
  FROM broker_receipts),
p AS (SELECT *, count(*) FILTER (WHERE ok) OVER (PARTITION BY file_path, message_kind, file_nbr, line_no) AS oks FROM r)
SELECT arg_min(receipt_id, (received_at, receipt_id)), min(received_at), (SELECT any_value(received_at) FROM r a WHERE a.ok AND a.run = p.run + 1),
       count(*), count(DISTINCT message), count(DISTINCT file_path), count(DISTINCT message) FILTER (WHERE oks = 0)
FROM p WHERE NOT ok GROUP BY run HAVING count(DISTINCT message) >= 3
