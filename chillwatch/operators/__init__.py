"""DataFrame -> DataFrame building blocks of the cold-chain models."""
