"""Campaign success analyses: factors, distributions, timing, staff picks, and approximate statistics."""
