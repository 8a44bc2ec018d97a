"""Structured Streaming jobs that update results incrementally as data arrives.

Matches can arrive days late and must still be counted, so no job sets a watermark or drops late rows. State is kept in
Spark's state store or in versioned tables and, like the ledger, grows with the number of distinct matches.
"""
