import random
from collections import Counter

from tapcast.llm.ordering import pair_consecutive_values


def test_pairs_consecutive_values_across_all_block_sizes(spark):
    rng = random.Random(0)
    numbers = sorted(
        {rng.randrange(-(2**bits), 2**bits) for bits in range(64) for _ in range(5)}
    )
    df = spark.createDataFrame(
        [("a", number) for number in numbers] + [("b", 7)], "key string, number long"
    )
    expected = [("a", *pair) for pair in zip([None, *numbers], [*numbers, None])] + [
        ("b", None, 7),
        ("b", 7, None),
    ]
    assert Counter(
        map(tuple, pair_consecutive_values(df, ["key"], "number").collect())
    ) == Counter(expected)
