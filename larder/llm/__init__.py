"""Operators that prepare text corpora for training language models: tokenizing, screening,
language identification, near-duplicate removal and packing into sequences."""
