"""Column expressions for part numbers, text fields, visitors and UTC time."""
