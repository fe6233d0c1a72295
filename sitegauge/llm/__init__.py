"""Convert crawled pages into training data for language models.

The operators extract, filter, deduplicate, mix and pack documents, and search their embeddings.
Nothing else in the library depends on this subpackage.
"""
