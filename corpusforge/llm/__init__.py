"""Operators that prepare text for language-model training, all running on Spark."""
