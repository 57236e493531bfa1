"""Text corpus preprocessing for language-model training.

Documents are rows with `doc_id` and `text` columns. Unless an operator documents otherwise:

* Null text is treated as an empty string. Texts are always processed in full.
* Each row is evaluated on its own text and gets its own result, even if its ID is null or duplicated.
* Other columns are ignored by reports and passed through unchanged by filters, regardless of their names.
* Empty input produces empty output.
"""
