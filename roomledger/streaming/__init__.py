"""Structured Streaming jobs that incrementally update published tables as files arrive.

Each `start_*` function takes a streaming DataFrame (see `inbox.read_inbox`) and a target directory, and returns
the running query. Each micro-batch is published as one release, and the checkpoint is stored in the target.
Batches are idempotent, so they are safe to retry after a failure. Each batch adds a directory to the tables that
it appends to; `table_clustering` compacts them.
"""
