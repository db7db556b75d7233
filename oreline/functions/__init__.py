"""Column expressions for parsing typed values and CSV fields, plus money and calendar helpers."""
