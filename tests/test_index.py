"""The stored index and answers follow their texts; the models are made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from tidewater.operators import rag


def refusing(allowed):
    """An embedder that fails on any text it should not be asked for."""
    class Refusing:  # local, so that it travels to the workers by value
        name = "refusing"

        def encode(self, texts):
            assert set(texts) <= allowed
            return np.array([[len(t), 1.0] for t in texts]).reshape(-1, 2)

    return Refusing()


def _chunks(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "chunk_no int, text string")


def test_refresh_embeds_only_new_texts(spark, scratch):
    old = rag.store_index(spark, _chunks(spark, ["a", "bb", "gone"]), refusing({"a", "bb", "gone"}), f"{scratch}/old")
    today = _chunks(spark, ["bb", "new", "a", "new"])
    got = rag.refresh_index(spark, today, refusing({"new"}), old, f"{scratch}/new").orderBy("chunk_no").collect()
    assert [(r["text"], r["reused"], r["embedding"][0]) for r in got] == [
        ("bb", True, 2.0), ("new", False, 3.0), ("a", True, 1.0), ("new", False, 3.0)]
    assert rag.refresh_index(spark, today, refusing(set()), old, f"{scratch}/new").count() == 4


def test_the_model_gets_texts_in_slices(spark):
    class Counting:
        name = "counting"

        def encode(self, texts):
            return np.full((len(texts), 1), len(texts))

    texts = spark.range(0, 2000, 1, 1).select(F.col("id").cast("string").alias("text"))
    sizes = [r["embedding"][0] for r in rag.embed(texts, "text", Counting()).collect()]
    assert len(sizes) == 2000 and max(sizes) <= rag.TEXTS_AT_ONCE < 2000


def test_an_edited_prompt_is_answered_anew(spark, scratch):
    model = rag.ExtractiveModel()
    ask = lambda text: rag.generate(spark.createDataFrame([(1, text)], "question_id bigint, prompt string"), model,
                                    f"{scratch}/answers", 1).collect()
    first = "Context:\nRain fell.\n\nQuestion: Rain?\nAnswer:"
    assert len(ask(first)) == 1
    assert [r["prompt"] for r in ask(first.replace("Rain?", "Snow?"))] == [first.replace("Rain?", "Snow?")]
    assert len(ask(first)) == 1
    assert spark.read.parquet(f"{scratch}/answers").count() == 2
