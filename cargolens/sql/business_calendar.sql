-- Every day of the arrival span with weekday, ISO week and business-day numbering (no holidays).
WITH d AS (SELECT CAST(unnest(generate_series(CAST(min(arrival_ts) AS DATE), CAST(max(arrival_ts) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day FROM milestone_changes)
SELECT day, isodow(day) - 1 AS weekday, weekofyear(day) AS iso_week, day = last_day(day) AS month_end,
       isodow(day) <= 5 AS business_day,
       CAST(sum(CASE WHEN isodow(day) <= 5 THEN 1 ELSE 0 END) OVER (ORDER BY day) AS INTEGER) AS business_day_no
FROM d
