"""Receivables and payables jobs: partner ledger, ageing, settlements and payment behaviour."""
