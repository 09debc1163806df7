"""Column expressions: device types, labels, dates, estimates."""
