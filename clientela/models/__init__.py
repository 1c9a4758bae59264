"""Models that are learned from data rather than defined by rules."""
