"""Text preprocessing for language model training: filtering, joins, search, mixing and encoding.

Nothing else in the library depends on this package.
"""
