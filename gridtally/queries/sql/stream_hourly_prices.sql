SELECT * FROM streamed_hours
