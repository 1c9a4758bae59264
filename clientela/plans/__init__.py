"""DataFrame patterns that stay distributed under heavy key skew."""
