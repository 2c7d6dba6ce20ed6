"""Corpus preprocessing for language model training: filtering, deduplication, mixing, tokenisation and packing.

Operators take a DataFrame with `doc_id` (bigint) and `text`. Null text is treated as empty, texts are always
processed in full, and empty input produces empty output. Other columns are ignored or passed through, regardless
of name; columns added by an operator overwrite existing ones with the same name. Each operator documents how it
handles null and duplicate ids. See `README.md` in this package for usage.
"""
