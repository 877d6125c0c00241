SELECT location_name, month_start, count(*) FILTER (on_peak) AS on_peak_hours,
    count(*) FILTER (NOT on_peak) AS off_peak_hours, avg(price) FILTER (on_peak) AS on_peak_avg,
    avg(price) FILTER (NOT on_peak) AS off_peak_avg, avg(price) AS all_hours_avg
FROM (SELECT *, NOT is_weekend AND clock_hour BETWEEN 7 AND 22 AS on_peak FROM hourly_prices)
GROUP BY ALL
