"""Jobs that update the books: loading, tagging, posting, bank reconciliation and the period close."""
