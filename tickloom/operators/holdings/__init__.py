"""Stock portfolio holdings: positions, limits, compliance and trading books."""
