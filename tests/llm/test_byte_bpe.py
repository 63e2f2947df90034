import os
import random

import numpy as np
import pytest
import tiktoken

from tabprobe.llm.byte_bpe import SPLIT_PATTERN, Prefixes, Vocabulary, decode, encode

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def vocabulary():
    with open(PATH, "rb") as f:
        return Vocabulary.parse(f.read())


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def ids(packed):
    return np.frombuffer(packed, dtype="<u4").tolist()


def test_random_texts_encode_as_the_library_does(vocabulary, library):
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "\x1c", "\x85", " ", " ", "'s", "'", "don't", "the", "Über", "ñ", "東京", "۳", "½", "12", "!?", "é", "🙂", "<|endoftext|>", "_", "anonhere", "QZX", "\x00"]
    for _ in range(6000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        got = vocabulary.encode(text)
        assert ids(got) == library.encode_ordinary(text), repr(text)
        assert vocabulary.decode(got) == text.encode()


def test_random_bytes_encode_as_merging_does(vocabulary):
    rng = random.Random(6)
    for _ in range(1500):
        data = bytes(rng.choices(b"etaoin shr\xc3\xa9\xff0", k=rng.randint(1, 30)))
        assert Prefixes(vocabulary, data).ids() == vocabulary.merged(data)


def test_appends_and_edits_equal_a_fresh_encoding(vocabulary):
    rng = random.Random(7)
    data = "".join(rng.choices("etaoinshrdlu", k=3000)).encode()
    table = Prefixes(vocabulary, data[:1000])
    table.append(data[1000:])
    assert table.last == Prefixes(vocabulary, data).last
    for _ in range(20):
        a = rng.randrange(len(table.data))
        b = min(len(table.data), a + rng.randint(0, 9))
        new = bytes(rng.choices(b"etaoin", k=rng.randint(0, 9)))
        want = table.data[:a] + new + table.data[b:]
        worked = table.replace(a, b, new)
        assert table.data == want and table.last == Prefixes(vocabulary, want).last
        assert worked <= 9 + 60 * vocabulary.longest


def test_odd_rows_round_trip(spark):
    rows = [(1, None, b"x"), (1, "", b"x"), (None, "a b" * 9, None), (2, "word " * 200_000, b"")]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids binary")
    out = decode(encode(df, PATH), PATH).collect()
    assert sorted(bytes(r.decoded).decode() for r in out) == sorted(r[1] or "" for r in rows)
    assert encode(df.limit(0), PATH).count() == 0
