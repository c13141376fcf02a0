"""Structured Streaming jobs: checkpointed relays whose micro-batches
replace their own output when replayed, running aggregates kept as
versioned tables, and a snapshot staged once and streamed with a topic."""
