"""Asking a language model from the executors, and the models that can be plugged in."""
