"""Prepare a text corpus for training a language model: filter, deduplicate, mix, score and tokenize it.

Each operator reads only the columns listed in its docstring, so other input columns never collide with its own.
Texts are always processed in full. Null text is treated as empty, and an empty table produces an empty result.
"""
