"""Exact ledger reports, implemented as DataFrame transformations."""
