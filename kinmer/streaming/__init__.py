"""Jobs that process a feed incrementally with Structured Streaming.

Each call processes the files that have arrived since the last call with the same `output_dir`, stops, and
returns the current result. Spark's offsets and state are stored in `output_dir/checkpoint`.

Each micro-batch writes its upserts to its own `batch=N` partition of a result table. A batch replayed
after a restart overwrites that partition, so no rows are lost or duplicated, and the cost of an update
scales with the batch size rather than the table size. The latest row for each key takes precedence.

No watermark is set, because late rows must not be dropped. State therefore grows with the feed, so
clusters should use the RocksDB state store, as the CLI does.
"""
