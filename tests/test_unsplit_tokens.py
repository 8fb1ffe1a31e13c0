"""Check that Arrow batch tokenization matches native Spark tokenization."""

from pyspark.sql import functions as F

from escapecast.functions.text import tokenize, unsplit_tokens
from escapecast.models.text import learn_vocabularies, tokenize_batch
from escapecast.operators.relational import local_table

# Synthetic test data, including the deliberately invalid UTF-8.
TEXTS = [
    b"",
    b" The Parser CRASHES,crashed\tat 42 x a1 1a  c++ a+b a=b a*b a___b a__b ",
    "İstanbul ΟΔΟΣ é éa éa 日本語 ab🙂cd no break ٣٤ \U00010400 \U00010400\U00010401".encode(),
    b"bad\xffbyte nul\x00byte cut\xc3",
    b"the 7",
    b"parser",
]


def test_arrow_and_spark_tokenizers_produce_same_tokens_and_vocabulary(spark):
    texts_df = local_table(
        spark, "cluster_id int, raw binary", [(1, text) for text in TEXTS]
    )
    text_col = F.col("raw").cast("string")
    split_df, unsplit_df = (
        texts_df.select("cluster_id", tokenizer(text_col).alias("tokens"))
        for tokenizer in (tokenize, unsplit_tokens)
    )
    expected = split_df.toArrow()["tokens"].to_pylist()
    batch = unsplit_df.toArrow()["tokens"].combine_chunks()
    assert tokenize_batch(batch).to_pylist() == expected
    assert [
        tokenize_batch(batch.slice(index, 1)).to_pylist()[0]
        for index in range(len(batch))
    ] == expected
    assert learn_vocabularies(unsplit_df, [1, 2], None) == learn_vocabularies(
        split_df, [1, 2], None
    )
