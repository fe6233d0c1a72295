"""Column expressions for text, numbers, timestamps, URLs, CSV fields, XML and report JSON."""
