"""Column expressions for cleaning text, parsing dates and numbers, and extracting data from HTML and XML."""
