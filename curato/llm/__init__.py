"""Preparation of language-model training text: quality rules, deduplication,
secret and toxicity scans, language identification, source mixing, chat
formatting, tokenisation and web archives."""
