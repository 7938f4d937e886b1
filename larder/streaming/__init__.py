"""Structured Streaming jobs. Each micro-batch is processed with ``foreachBatch`` and published as
one batch folder with a completion marker, so a batch replayed after a failure is written once.
Results that need exact distinct counts are kept as small per-batch partial aggregates and merged
by a batch query, instead of unbounded state in the state store."""
