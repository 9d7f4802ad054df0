-- Arrival floored, ceiled and rounded half-to-even to 15 minutes, and as text.
WITH d AS (SELECT event_id, arrival_ts, epoch_us(arrival_ts) AS us FROM (SELECT * FROM milestone_changes QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq_nbr) = 1))
SELECT event_id, arrival_ts, make_timestamp(CAST(floor(us / 900000000.0) AS BIGINT) * 900000000) AS floor15,
       make_timestamp(CAST(ceil(us / 900000000.0) AS BIGINT) * 900000000) AS ceil15,
       make_timestamp(CAST(round_even(CAST(us AS DECIMAL(20,0)) / 900000000, 0) AS BIGINT) * 900000000) AS round15,
       date_trunc('day', arrival_ts) AS day_start, strftime(arrival_ts, '%Y-%m-%d %H:%M') AS label
FROM d
