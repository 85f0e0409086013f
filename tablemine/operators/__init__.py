"""DataFrame-to-DataFrame operators: cleaning, merging, profiling, distributions, models."""
