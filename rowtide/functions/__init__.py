"""Column expressions for strict JSON parsing, timezone-naive timestamps and prices."""
