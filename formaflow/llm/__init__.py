"""Preparation of text corpora for training language models: filters, near copies, mixing, packing."""
