-- The daily calendar 2020-2025 with ISO week, English names, weekend, holiday and season flags.
WITH days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2020-01-01', DATE '2026-01-01', INTERVAL 1 DAY) AS r(d))
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
       CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(year(d) AS INTEGER) AS year, CAST(weekofyear(d) AS INTEGER) AS iso_week,
       strftime(d, '%A') AS day_name, strftime(d, '%B') AS month_name, isodow(d) >= 6 AS is_weekend,
       EXISTS (SELECT 1 FROM calendar_events e WHERE e.kind = 'holiday' AND days.d BETWEEN e.start_date AND e.end_date) AS is_holiday,
       EXISTS (SELECT 1 FROM calendar_events e WHERE e.kind = 'season' AND days.d BETWEEN e.start_date AND e.end_date) AS in_season
FROM days
