import pytest


@pytest.fixture(scope="session")
def rows_by_id():
    """Rows of a DataFrame as a dict from their first column to the others."""

    def collect(df):
        return {r[0]: tuple(r)[1:] for r in df.collect()}

    return collect
