"""Operators that prepare text corpora for training language models: near-duplicate
search, decontamination, classification, mixing and token output."""
