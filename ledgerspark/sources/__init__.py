"""Read the books with explicit schemas, and write results to tables."""
