"""Market analysis on top of the hourly and daily prices."""
