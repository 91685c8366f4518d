"""Storage-agnostic DataFrame transformations. The jobs in `plans` handle paths and I/O."""
