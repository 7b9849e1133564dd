"""Structured Streaming jobs: the stateful quota, the micro-batch advice job and monitors.

Every job takes explicit source, output and checkpoint paths.  Outputs are
written per micro-batch id (overwriting only that batch's folder), so a
replayed micro-batch changes nothing, and all state lives in the checkpoint.
"""
