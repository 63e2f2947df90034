import random

import numpy as np
import pytest

from tabprobe.llm.token_files import document_lengths


@pytest.mark.parametrize("token_bytes, block_bytes", [(4, 16), (2, 64), (4, 1 << 20)])
def test_counts_equal_a_walk_along_the_files(spark, tmp_path, token_bytes, block_bytes):
    rng, want = random.Random(block_bytes), []
    for name in ("a", "b", "c d", "none"):
        tokens = [rng.choice([1, 2, 3, 9, 9] if name == "b" else [1, 2, 3] * 9 + [9]) for _ in range(rng.randint(1, 400))]
        tokens = tokens if name != "none" else [3] * 100
        (tmp_path / name).write_bytes(np.array(tokens, dtype=f"<u{token_bytes}").tobytes() + b"\x09" * (name == "a"))
        count = number = 0
        for t in tokens:
            count += t != 9
            if t == 9:
                want.append((name, number, count))
                count, number = 0, number + 1
        want += [(name, number, count)] * (count > 0)
    (tmp_path / "empty").write_bytes(b"")
    got = document_lengths(spark, str(tmp_path), 9, token_bytes, block_bytes).collect()
    assert sorted((r.path.rpartition("/")[2].replace("%20", " "), r.document, r.n_tokens) for r in got) == sorted(want)
