"""Approximate queries using sketches and sampling, with stated error bounds at a fraction of the exact cost."""
