"""DataFrame -> DataFrame analytics over the ledger and price tables."""
