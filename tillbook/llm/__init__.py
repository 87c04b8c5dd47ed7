"""Operators that prepare a text corpus for training language models.

They filter (`quality`, `language`), deduplicate (`exact_dedup`, `simhash`, `embedding_dedup`, `passages`),
tokenize (`byte_bpe`, `packing`, `token_files`) and archive (`warc`). `queries` applies each to a directory of
tables. Nothing else in the library depends on this package.

Every operator reads only the specified columns, so additional columns may have any name. Functions that report
on documents return a fixed schema; functions that filter or edit documents preserve the input columns.
Inputs may be evaluated more than once and must be deterministic.
"""
