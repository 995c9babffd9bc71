import pytest
from pyspark.sql.classic.dataframe import DataFrame


@pytest.fixture(autouse=True)
def nothing_is_small(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture
def written(monkeypatch):
    """Return a function that lists the DataFrames written so far that contain a given column."""
    written_dfs, get_writer = [], DataFrame.write.fget
    monkeypatch.setattr(
        DataFrame,
        "write",
        property(lambda df: written_dfs.append(df) or get_writer(df)),
    )
    return lambda column: [df for df in written_dfs if column in df.columns]
