"""Column functions: JSON field access, dates, labels and message text."""
