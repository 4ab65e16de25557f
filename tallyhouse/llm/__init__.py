"""Operators that prepare documents and web pages as training text for language models."""
