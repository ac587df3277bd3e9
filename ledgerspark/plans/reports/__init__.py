"""Reporting jobs for the general ledger, financial statements, journals, taxes, cash flow and invoices."""
