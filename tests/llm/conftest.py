import random

import pytest

#: Made-up personal data for the tests; no address, card or number is real.
PRIVATE = ("Mail bob.x@mail8.example.com or a@b.c_d@e.f now", "from 42.144.35.254, not 300.1.1.1.9 or 1.2.3",
           "card 4111 1111 1111 1111 and 4111111111111112", "call +1 (875) 555-8822 or +12 3")


@pytest.fixture(scope="session")
def odd_texts():
    """Texts with copies, near copies, repeated lines and odd cases, as (id, text)."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aeioubcdrstéß") for _ in range(rng.randint(2, 7)))
    texts = [None, "", " ", "\n\n", "One", "one ONE one", " a　 b  c\r\n", "<|endoftext|> x", "x" * 70_000]
    common = "This line is in many texts."
    for _ in range(14):
        own = [word() for _ in range(rng.randint(60, 400))]
        texts += [" ".join(own) + "\n" + common, " ".join(own) + "\n" + common]
        near = list(own)
        near[7] = word()
        texts.append(" ".join(near).title() + "\n  " + common.upper())
    texts += list(PRIVATE) + ["again and again " * 40, "# | $ % " * 30 + " ".join(word() for _ in range(80))]
    texts.append(" ".join(word() for _ in range(30_000)))
    return list(enumerate(texts))


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts as documents, with columns whose names operators use themselves."""
    rows = [(i, t, ("en", "de", None)[i % 3], None if i % 7 == 0 else f"s{i % 2}", "mine", 1) for i, t in odd_texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id string, n int")
