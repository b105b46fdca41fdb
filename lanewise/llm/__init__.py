"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and packing.

Every operator treats null text as an empty string and returns no rows for empty input. Output columns
overwrite existing columns of the same name, and temporary columns never collide with the caller's.
Nothing else in the library depends on this package.
"""
