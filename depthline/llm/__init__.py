"""Operators that prepare a text corpus for training a language model.

This subpackage depends only on a few shared helpers; the rest of the package does not import it.
"""
