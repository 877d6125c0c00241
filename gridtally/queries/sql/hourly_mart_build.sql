SELECT * FROM hourly_mart
