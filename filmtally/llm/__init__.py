"""Operators that prepare text for training language models: filtering,
de-duplication, decontamination, formatting, packing and archive files."""
