"""Tokenizer, normalisation, cleaning and message stripping on odd strings."""

from pyspark.sql import functions as F

from lexigraph.functions import text as tx


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t"))).first()[0]


def test_tokens_keep_inner_punctuation(spark):
    got = one(spark, lambda c: tx.tokens(c, ["the"]), "(Don't) e-mail... «oui» x 42 THE")
    assert got == ["don't", "e-mail", "«oui»", "42"]
    assert one(spark, tx.tokens, None) == []


def test_tokens_unicode_lowercase_and_spaces(spark):
    text = "ΟΔΟΣ İstanbul ab\x1ccd"
    assert one(spark, tx.tokens, text) == [t for t in text.lower().split() if len(t) >= 2]
    assert one(spark, tx.tokens, text)[0] == "οδος"


def test_normalize_is_idempotent(spark):
    text = "  A\tB\n\nC  D  "
    once = one(spark, tx.normalize, text)
    assert once == "a b c d"
    assert one(spark, tx.normalize, once) == once


def test_clean_drops_short_and_stop_tokens(spark):
    assert one(spark, lambda c: tx.clean(c, ["and"]), "e-mail and_x A b 42!") == "mail and_x 42"


def test_strip_message_parts(spark):
    # A made-up forum message for the test.
    msg = ("From: a@b\nSubject: hi\n\nIn article <1> x writes:\n> quoted\nbody line\n"
           "| piped\nkeep me\n-- \nsig line")
    assert one(spark, tx.strip_message, msg) == "body line\nkeep me"
    assert one(spark, tx.strip_message, "header only") == ""
    assert one(spark, tx.strip_message, None) == ""
    assert one(spark, tx.strip_message, "h\n\n\nfirst\nsecond") == "\nfirst\nsecond"


def test_split_column(spark):
    df = spark.createDataFrame([(1, "a\tb\tc"), (2, "a"), (3, None)], "id int, packed string")
    got = {r.id: (r.text, r.label) for r in
           tx.split_column(df, "packed", ["text", "label"]).collect()}
    assert got == {1: ("a", "b\tc"), 2: ("a", None), 3: (None, None)}
    assert tx.split_column(df, "absent", ["x"]).columns == df.columns
    three = tx.split_column(df, "packed", ["x", "y", "z"]).first()
    assert (three.x, three.y, three.z) == ("a", "b", "c")


def test_long_stop_lists_are_inlined(spark):
    from lexigraph.operators import vocab as vb
    from lexigraph.sources.corpora import stop_words
    terms = spark.range(60_000).selectExpr("concat('stop', id) as term", "'english' as list_name")
    docs = spark.createDataFrame([(1, "stop7 stays stop59999 here")], "doc_id long, text string")
    assert vb.tokenize(docs, stop_words(terms)).first().tokens == ["stays", "here"]
