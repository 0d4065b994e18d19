"""Preparing text collections for language-model training: cleaning, filtering, mixing and sharding."""
