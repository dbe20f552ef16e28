"""Domain-agnostic DataFrame transformations that can be chained with `transform`."""
