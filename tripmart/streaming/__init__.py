"""Structured Streaming jobs that incrementally update stored tables.

Trips can arrive months late and must still be counted, so no job sets a watermark. Each job takes a
streaming DataFrame and a target table, and stores its checkpoint under the table's location. With a
trigger ``interval`` such as ``"1 minute"``, it runs until stopped; without one, it processes all
available data and exits.
"""
