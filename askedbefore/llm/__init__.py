"""Text preprocessing for language model training: filter, score, deduplicate, decontaminate and pack documents.

Input DataFrames need a ``text`` column and, for operators that compare documents, an integer ``doc_id`` column.
Other columns are never read. Operators that add columns overwrite existing columns with the same name.
"""
