"""Storage layer: scratch space, published outputs, run archives and the warehouse."""
