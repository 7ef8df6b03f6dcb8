"""Operators that turn raw text corpora into training data for language models.

Nothing else in the library imports this package. All operators follow the same conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- Text is never truncated. An empty input table produces an empty result.
- An output column overwrites an input column of the same name; no other column name is reserved.
- Intermediate tables are written to the shared checkpoint directory, so jobs survive executor loss.
"""
