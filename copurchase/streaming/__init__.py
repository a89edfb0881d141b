"""Structured Streaming capture: keep the stored pair table, and the lists served
from it, current from a stream of line-added events."""

from copurchase.streaming.capture import apply_lines, maintain_pairs, repair_missed_lines, valid_feed_lines

__all__ = ["apply_lines", "maintain_pairs", "repair_missed_lines", "valid_feed_lines"]
