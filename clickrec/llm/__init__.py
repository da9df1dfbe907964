"""Preparing text corpora for language-model training: duplicates, quality, secrets, licences,
URL reputation, source mixing, packing and token files. Nothing else in the library needs it."""
