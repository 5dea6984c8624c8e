"""Text corpus preparation for language-model training: extraction, filtering, deduplication, mixing and packing.

Nothing else in the library depends on this package. Unless documented otherwise, operators read the columns
`doc_id` (an integer) and `text`, treat null text as empty and process whole texts of any length. Output columns
overwrite input columns of the same name, and empty input produces an empty result.
"""
