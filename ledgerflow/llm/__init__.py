"""Operators for preparing large text corpora: search, deduplication, archives, sharding,
decontamination, tokenization, secret scans, chat formatting and language labels."""
