"""Column expressions for bank codes, packed dates, money and deterministic random values."""
