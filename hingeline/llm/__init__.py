"""Operators that prepare a text corpus for language model training.

*Documents* are a DataFrame with an integer `doc_id` and a string `text`. A *word* is a sequence of
characters delimited by ASCII whitespace. Unless documented otherwise, each operator

- returns one row per input row, so duplicates are preserved and empty input gives empty output;
- treats null text as an empty string and never truncates text;
- reads only its documented columns, so extra columns may have any name;
- is deterministic, regardless of how the input is partitioned.

Intermediate tables are written under `spark.checkpoint.dir`, so they survive executor loss.
"""
