"""Column expressions for timestamp arithmetic, calendars, climate, demand factors and error metrics."""
