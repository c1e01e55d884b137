import pytest
from pyspark.sql import Row
from pyspark.sql import types as T

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
    # Names that operators use for themselves.
    T.StructField("length", T.StringType()), T.StructField("site", T.StringType()), T.StructField("copy", T.StringType()),
    T.StructField("component_id", T.StringType()), T.StructField("n", T.StringType()),
])


@pytest.fixture()
def documents(spark):
    """Builds a table of documents from (id, text[, source]) with extra columns."""

    def build(rows):
        full = [
            (r[0], r[1], None, r[2] if len(r) > 2 else "a", None, "x", None, "y", "z", None) for r in rows
        ]
        return spark.createDataFrame(full, DOCUMENTS).repartition(3)

    return build


@pytest.fixture()
def by_id():
    def collect(df, key="doc_id") -> dict[object, Row]:
        return {r[key]: r for r in df.collect()}

    return collect
