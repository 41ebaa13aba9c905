"""Readers, parsers and writers for the supported input and output formats.

Parsers operate on DataFrames of whole files, log lines or response bodies, regardless of their source.
"""
