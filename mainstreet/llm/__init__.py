"""Text corpus preprocessing for language model training.

Each operator takes a DataFrame with ``doc_id`` (an integer) and ``text``, and returns it with
additional columns. Unless documented otherwise:

- null text is treated as empty, and a null ``doc_id`` sorts last;
- each input row, including duplicates, produces one output row, and empty input gives empty output;
- other columns pass through, including nulls, unless an added column of the same name replaces them;
- texts are loaded in full, so a task needs memory for a fixed-size batch plus the longest text.
"""
