"""Streaming versions of the batch validations and metrics, updated incrementally.

No job sets a watermark because records can arrive weeks late and must still be counted. Results
therefore do not depend on arrival order, micro-batch boundaries or restarts.
"""
