"""Tests for the operators that prepare LLM training text. All texts here are synthetic."""
