"""Structured Streaming jobs over the action log and the payment ledger.

Each job reads its log as a file stream with the declared schema, keeps its
running state (which rows were seen, running totals) in Spark's state store
under a checkpoint folder, and writes results that survive a stop and restart:
a job started again with the same folder resumes where it stopped, without
losing or repeating rows.
"""
