"""Text and embedding preparation for language-model training data.

Each module holds one operator over DataFrames of documents, pages or vectors;
``queries`` applies them to a folder of tables. Nothing outside this package imports it.
"""
