"""DataFrame-in, DataFrame-out building blocks, independent of storage paths."""
