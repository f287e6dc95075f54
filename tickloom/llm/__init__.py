"""Text corpus preparation for language models: filtering, deduplication, mixing and encoding.

Operators take a DataFrame of documents with a ``text`` column. Those that compare documents also need an
integer ``doc_id``. Unless documented otherwise, null text is treated as empty, every input row gets a result
(including duplicates), empty input produces empty output, other columns are unrestricted, and output
columns overwrite input columns of the same name.
"""
