"""Domain-independent DataFrame operators: joins, encoding, resampling and models."""
