"""Structured Streaming jobs that incrementally update a store's tables as files arrive.

Each job processes all available files and returns its table or, with `follow`, keeps polling until stopped.
Checkpoints live in the store, so rerunning a job with the same `store_dir` resumes it. Trades can arrive months late
and must still be counted, so no job uses a watermark, and results are independent of batch size and arrival order.
"""
