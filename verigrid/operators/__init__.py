"""DataFrame-to-DataFrame transformations.

Model, run, horizon and variable are represented as columns rather than iterated over in Python, so the
same query plan handles a single run or the entire archive.
"""
