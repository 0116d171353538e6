"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames; texts are UTF-8 strings and a null
text counts as an empty one unless its function says otherwise. Each module also
holds the job of ``(spark, data_dir)`` that applies the operator to the stored
``documents`` table.
"""
