"""Operators that turn raw text and web crawl data into training data for language models."""
