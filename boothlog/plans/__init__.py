"""DataFrame transformations for terminal logs, with one package per subject area.

Each package contains its transformations, a ``queries`` module that runs them on a directory of
input tables, and the reference SQL that the tests compare them against.
"""
