"""DataFrame transformations. They may stage intermediate results but never publish output."""
