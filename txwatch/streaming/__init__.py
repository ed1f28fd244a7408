"""Structured Streaming jobs and the batch statement of their watermark.

The detection job runs three independent streaming queries over one message
source, each with its own checkpoint: ledger landing (with quarantine),
high-value alerts, and impossible-travel alerts with a two-minute event-time
watermark.  Every sink is idempotent, so a restart from the checkpoint or a
replayed micro-batch adds nothing twice.
"""
