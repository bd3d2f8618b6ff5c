"""Fraud link analysis over payments between accounts, shared contacts and shared customers."""
