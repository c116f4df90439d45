"""End-to-end batch jobs: each reads a source, applies the operators and writes its results.

Each job writes only to its own subdirectories under the given output directory.
"""
