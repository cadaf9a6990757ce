"""Column expressions: text, URLs, addresses, emails, CSV, opening hours and HTML."""
