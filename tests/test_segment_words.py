"""The words that the segment model learns from."""

from spendlake.plans.classify import segment_pipeline


def test_words_are_looked_up_not_what_lies_between_them(spark):
    tokenizer = segment_pipeline().getStages()[1]
    texts = ["Laptop, 15-inch  (new)\npo_P01 x", "!?", "", "café sup_7", "a--bc"]
    words = [r._tokens for r in tokenizer.transform(spark.createDataFrame([(t,) for t in texts], "_text string")).collect()]
    assert words == [["laptop", "15", "inch", "new", "po_p01"], [], [], ["caf", "sup_7"], ["bc"]]
    # Splitting long texts at a negated class takes several times as long.
    assert not tokenizer.getGaps()
