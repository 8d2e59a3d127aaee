"""Training-data operators: deduplication, quality, decontamination, tokenizing, sharding and archives."""
