"""Models fitted from data: feature transformers, classifiers and clustering."""
