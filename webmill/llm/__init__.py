"""Preparing text for training: filters, de-duplication, mixing and packing of documents."""
