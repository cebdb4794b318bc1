"""Column expressions: dates and time zones, text, risk bands."""
