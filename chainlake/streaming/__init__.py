"""Structured Streaming forms of the batch jobs: file or Kafka sources,
micro-batches through the same DataFrame operators, checkpointed
progress and idempotent sinks."""
