"""Python workers do not hold the tokenizers of an earlier stage while they do other work."""

from __future__ import annotations

import os

import pyarrow as pa

from ledgerloom.llm import language, packing, simhash

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoders_held(spark) -> int:
    """The most text encoders alive in one Python worker."""

    def count(source):
        import gc

        from ledgerloom.llm.tokens import TextEncoder

        gc.collect()
        alive = sum(isinstance(o, TextEncoder) for o in gc.get_objects())
        for batch in source:
            yield pa.RecordBatch.from_arrays([pa.array([alive] * len(batch))], ["alive"])

    return spark.range(0, 8, 1, 1).mapInArrow(count, "alive bigint").agg({"alive": "max"}).first()[0]


def test_later_stages_free_the_tokenizer(spark):
    docs = spark.createDataFrame([(1, "the house with water", "en")], "doc_id bigint, text string, lang string").coalesce(1)
    learned = language.learn(docs)
    for other_work in (lambda: language.identify(docs, learned), lambda: simhash.fingerprints(docs)):
        packing.cut_pieces(docs, TOKENIZER, 0, 2048).collect()
        assert encoders_held(spark) == 1
        other_work().collect()
        assert encoders_held(spark) == 0
