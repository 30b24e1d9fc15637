"""Structured Streaming jobs that keep a store up to date.

Bars routinely arrive years late, and a watermark would drop them. These jobs therefore
keep their state in the store's tables and process each micro-batch idempotently.
"""
