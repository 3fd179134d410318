"""Structured Streaming jobs that keep the store's tables up to date.

Offline plays and history exports can arrive months late and must still be processed, so no
watermark could safely evict state. The jobs therefore keep their state in their output tables
rather than on the executors.
"""
