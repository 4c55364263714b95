"""Structured Streaming jobs that incrementally update tables as Parquet files arrive.

Each call processes the files added since the last call with the same `output` and then stops, so
it can be scheduled at any frequency. It returns the table that it maintains.

Reports can arrive months late and must still be included, so a watermark could never evict a key.
These jobs therefore use their persisted tables as state, rather than a state store that would have
to hold the full history. Each micro-batch reads and writes only the affected partitions.
"""
