"""Tables updated incrementally by Structured Streaming as ledger data arrives.

Rows can arrive years late and must still be included, so no stream uses a watermark. Results are independent of
arrival order, batch size and restarts.
"""
