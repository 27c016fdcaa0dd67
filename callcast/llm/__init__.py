"""Operators that prepare a text corpus for training language models.

The following rules apply to all operators, in addition to those in each operator's docstring:

- Null text is treated as empty, and text is never truncated.
- IDs may be null or duplicated. Rows with the same ID and content get the same result, once per input row.
- Other columns never affect the result. When they are passed through, a result column replaces one of the same name.
- Empty input produces an empty result with the usual schema.
"""
