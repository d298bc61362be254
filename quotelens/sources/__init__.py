"""Readers and writers for catalog tables, export directories, result tables and scratch storage."""
