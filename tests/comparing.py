"""Comparing the rows of DataFrames in tests."""


def rows(df, cols=None):
    """Rows of ``df`` as a sorted list of tuples (None sorts first)."""
    cols = cols or df.columns
    out = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    return sorted(out, key=lambda t: tuple((x is not None, x) for x in t))
