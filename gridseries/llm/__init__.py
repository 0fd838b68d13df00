"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer `doc_id` column and a `text` column. Unless documented
otherwise, null text is treated as empty, a null `doc_id` is preserved, and duplicate rows count as
separate documents. Other columns are ignored; when they are passed through, an output column
overwrites the input column of the same name. Texts are always processed in full.

Nothing else in the library depends on this subpackage.
"""
