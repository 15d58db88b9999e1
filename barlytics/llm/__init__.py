"""Text preprocessing for language-model training: archives, filters, deduplication and packing.

Nothing else in the library depends on this subpackage. It additionally requires the
``tokenizers``, ``xxhash`` and ``zstandard`` packages on executors.
"""
