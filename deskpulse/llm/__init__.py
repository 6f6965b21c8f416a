"""Training-data operators over text and vectors: tokenizing, search, deduplication, scanning, scoring and packing."""
