"""Column expressions for parsing, dates and times, geolocation, names and fraud metrics."""
