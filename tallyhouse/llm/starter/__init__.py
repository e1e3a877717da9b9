"""Synthetic labelled examples for bootstrapping the operators' models before you label any data.

All words, names and numbers are synthetic. Models trained on your own labels will perform better on
your own sources.
"""
