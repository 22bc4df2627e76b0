import pytest
from pyspark.sql import types as T

DOCUMENT = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                         T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                         T.StructField("n_chars", T.LongType())])


@pytest.fixture
def documents(spark):
    """Builds a documents table from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    def make(*rows):
        full = [(r + ("en", "site"))[:4] if len(r) == 2 else r for r in rows]
        return spark.createDataFrame([(i, t, lang, s, len(t) if t is not None else None) for i, t, lang, s in full],
                                     DOCUMENT).repartition(3)
    return make
