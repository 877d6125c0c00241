"""Statistical models fitted to price data."""
