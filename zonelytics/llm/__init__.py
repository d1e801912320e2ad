"""Operators for preparing and scoring text, web pages and vectors at scale."""
