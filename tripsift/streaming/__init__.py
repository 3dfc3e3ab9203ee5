"""Structured Streaming versions of the selection and reports."""

__all__ = [
]
