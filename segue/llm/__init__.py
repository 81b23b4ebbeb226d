"""Operators that turn raw text, web pages and chat logs into training data for language models."""
