"""Price series and derived data: bars, indicators, regimes, factors and options."""
