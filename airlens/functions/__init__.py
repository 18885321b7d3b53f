"""Column-level helpers: rounding, fixed bands and distribution tails."""
