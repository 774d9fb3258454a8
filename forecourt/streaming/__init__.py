"""Structured Streaming jobs.

Each job processes all available data, stops, and resumes from its checkpoint when called again.
No job sets a watermark: late rows are never dropped, and results do not depend on arrival order.
"""
