"""Readers for CSV exports, scam report feeds and the typed ledger, plus object store configuration."""
