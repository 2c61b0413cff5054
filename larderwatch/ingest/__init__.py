"""Parse raw listing pages and XML documents into rows."""
