"""Vocabulary coding and one-hot layouts on the examples they are defined by."""

from riskframe.operators import encode


def frames(spark, train_vals, test_vals):
    train = spark.createDataFrame([(i, v) for i, v in enumerate(train_vals)], "SK_ID_CURR long, c string")
    test = spark.createDataFrame([(100 + i, v) for i, v in enumerate(test_vals)], "SK_ID_CURR long, c string")
    return train, test


def codes(df):
    return [r["code"] for r in df.orderBy("SK_ID_CURR").collect()]


def test_train_vocabulary_unseen_is_null(spark):
    train, test = frames(spark, ["a", "b"], ["b", "c"])
    assert codes(encode.align_categories_train(train, test, ["c"])) == [1, None]


def test_union_vocabulary(spark):
    train, test = frames(spark, ["a", "b"], ["b", "c"])
    assert codes(encode.align_categories_union(train, test, ["c"])) == [1, 2]


def test_code_point_order_and_case(spark):
    train, test = frames(spark, ["b", "B", "a ", "a", None], [])
    vocab = {r["level"]: r["code"] for r in encode.fit_vocabulary(train, ["c"]).collect()}
    assert vocab == {"B": 0, "a": 1, "a ": 2, "b": 3}


def test_one_hot_example(spark):
    train, test = frames(spark, ["a", "b", "c", None], ["b", "c", "z", None])
    out = encode.one_hot(train, test, "c")
    rows = {}
    for r in out.collect():
        rows.setdefault(r["SK_ID_CURR"], {})[r["indicator"]] = r["value"]
    assert rows[100] == {"c_b": 1, "c_c": 0, "c_nan": 0}
    assert rows[101] == {"c_b": 0, "c_c": 1, "c_nan": 0}
    assert rows[102] == {"c_b": 0, "c_c": 0, "c_nan": 0}
    assert rows[103] == {"c_b": 0, "c_c": 0, "c_nan": 1}


def test_large_vocabulary_with_a_frequent_level(spark):
    """One level on most rows and many missing ones, coded without broadcasting anything."""
    values = ["common"] * 900 + [None] * 50 + [f"rare {i}" for i in range(50)]
    train, _ = frames(spark, values, [])
    vocab = encode.fit_vocabulary(train, ["c"])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = encode.apply_vocabulary(train, ["c"], vocab, ["SK_ID_CURR"], broadcast_bytes=0)
        found = codes(shuffled)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    order = sorted({v for v in values if v is not None})
    assert found == [None if v is None else order.index(v) for v in values]
    assert codes(encode.apply_vocabulary(train, ["c"], vocab, ["SK_ID_CURR"])) == found
