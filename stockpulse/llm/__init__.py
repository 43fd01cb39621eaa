"""Operators for preparing text, embedding and chat data for language models."""
