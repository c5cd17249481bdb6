"""Preparation of text corpora for training: filtering, de-duplication, mixing, encoding."""
