"""Structured Streaming jobs that update tables incrementally as rows arrive.

Deliveries are months apart and rows can be years late, so no job uses a watermark. Each job
processes the available data and stops; on restart, it resumes from its checkpoint in the warehouse.
"""
