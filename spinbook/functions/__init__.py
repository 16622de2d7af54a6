"""Column functions for strict text parsing, timezone-naive timestamp arithmetic and monetary calculations."""
