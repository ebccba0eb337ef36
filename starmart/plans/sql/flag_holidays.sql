-- Each day of 2020-2025 and whether a holiday event covers it.
WITH days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2020-01-01', DATE '2026-01-01', INTERVAL 1 DAY) AS r(d))
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
       EXISTS (SELECT 1 FROM calendar_events e WHERE e.kind = 'holiday' AND days.d BETWEEN e.start_date AND e.end_date) AS is_holiday
FROM days
