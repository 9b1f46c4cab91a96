"""Shared utilities for the corpus operators: vectorised steps, batched shuffles, record linkage and succinct arrays."""
