"""Text and vector operators for preparing language-model training data.

Every operator takes and returns DataFrames. ``queries`` applies each one to a
folder of tables; nothing else in the package depends on this sub-package.
"""
