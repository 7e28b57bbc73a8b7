"""Results in a form that tests can compare."""


def rows(df):
    """Collected rows as plain tuples (nested rows and lists become tuples)."""

    def plain(v):
        if isinstance(v, (list, tuple)):
            return tuple(plain(x) for x in v)
        return v

    return [plain(tuple(r)) for r in df.collect()]
