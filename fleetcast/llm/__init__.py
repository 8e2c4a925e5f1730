"""Preparing a text corpus for language-model training: quality rules, near-duplicate and repeated-passage removal,
benchmark decontamination, language identification, URL filters, tokenizing, chat formatting and sharding.

Nothing else in the library imports this subpackage."""
