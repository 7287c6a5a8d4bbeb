"""Text corpus preparation for language model training: filtering, deduplication, pseudonymization and packing."""
