SELECT *, date_diff('second', window_end, watermark_at_arrival) AS seconds_late FROM late_events
