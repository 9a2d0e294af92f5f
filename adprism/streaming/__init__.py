"""Structured Streaming jobs that incrementally update stored tables as Parquet files arrive in a landing folder.

None of them uses a watermark: lifetime totals must include arbitrarily late rows, and ids must be
deduplicated across the full history. State therefore grows with the number of keys and is kept on disk,
either in RocksDB or in the stored table itself.
"""
