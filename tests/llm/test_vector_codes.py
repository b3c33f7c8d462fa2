"""Vector codes against a plain computation in whole numbers."""

import math
import random

from shoal.llm import vector_codes


def plain_codes(rows, parts, entries, rounds):
    """{vec_id: (code, error)} and codebooks for rows of equal length, ids in order."""
    width = len(rows[0][1]) // parts
    cut = {i: [[math.floor(4096 * x) for x in v[p * width:(p + 1) * width]] for p in range(parts)]
           for i, v in rows}
    books = [[cut[i][p] for i, _ in rows[:entries]] for p in range(parts)]

    def near(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            homes = [near(v[p], book)[1] for v in cut.values()]
            for k in range(len(book)):
                mine = [v[p] for v, home in zip(cut.values(), homes) if home == k]
                if mine:
                    book[k] = [sum(c) // len(mine) for c in zip(*mine)]
    out = {}
    for i, v in cut.items():
        found = [near(v[p], books[p]) for p in range(parts)]
        out[i] = "".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found)
    return out, books


def test_codes_match_a_plain_computation(spark):
    rng = random.Random(2)
    rows = [(i, [rng.choice([0.0, -0.001, 0.5, rng.gauss(0, 1)]) for _ in range(16)]) for i in range(600)]
    rows += [(1000 + i, rows[7][1]) for i in range(300)]
    odd = [(-1, None), (-2, []), (-3, [math.nan] * 16), (-4, [math.inf] * 16), (-5, [None] * 16), (700, [1.0])]
    df = spark.createDataFrame([(i, v, i % 3, "x") for i, v in rows + odd],
                               "vec_id long, vector array<double>, label int, code string")
    codes, books = vector_codes.compress(df.repartition(5), parts=4, entries=16, rounds=3)
    want, plain = plain_codes(rows, 4, 16, 3)
    got = codes.collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want and len(got) == len(rows)
    assert books.tolist() == plain
    numbers = vector_codes.whole_numbers(vector_codes.np.array([v for _, v in rows]), 4).reshape(900, -1)
    back = vector_codes.restore([want[i][0] for i, _ in rows], books)
    assert vector_codes.squared(numbers, back).tolist() == [want[i][1] for i, _ in rows]


def test_few_uneven_huge_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [1e30, -1e30, 0.1], None), (None, [0.0, 0.1, 0.2], None)],
                               "vec_id long, vector array<double>, label int")
    codes, books = vector_codes.compress(df, parts=2)
    assert [r.error for r in codes.collect()] == [0, 0] and books.shape == (2, 2, 2)
    codes, books = vector_codes.compress(df.limit(0))
    assert codes.isEmpty() and not books.size
