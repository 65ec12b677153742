"""Text corpus preparation for language-model training: labelling, cleaning, deduplication, mixing and sharding."""
