"""Structured Streaming jobs over the live feeds.

Each job returns a `DataStreamWriter` that checkpoints to the warehouse. Set a trigger and start it,
or pass it to `run_available_now`. Events can arrive arbitrarily late, so no job uses a watermark
to drop rows: state is persisted on disk, and every write is idempotent.
"""
