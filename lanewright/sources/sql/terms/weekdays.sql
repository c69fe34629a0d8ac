-- The weekdays and their numbers.
SELECT n::INT AS weekday_no, dayname(DATE '2023-12-31' + n::INT) AS weekday_name
    FROM range(1, 8) t(n)
