"""Vector codes, whitening and their eigenvectors against plain numpy versions."""

import hashlib
import math

import numpy as np
import pytest

from tallyhouse.llm import vector_codes, whitening
from tallyhouse.llm.eigen import eigen

SCHEMA = "vec_id bigint, embedding array<float>, label int, kept string, codes int"


def vector_rows(count=300, seed=3):
    """Clustered vectors with repeats and ties, then rows that cannot be used."""
    random = np.random.default_rng(seed)
    centres = random.normal(0, 0.2, (7, 16))
    vectors = (centres[random.integers(0, 7, count)] + random.normal(0, 0.03, (count, 16))).astype(np.float32)
    vectors[5] = vectors[4]
    vectors[40:60] = vectors[39]
    rows = [(3 * at, vector.tolist(), None if at % 5 == 0 else at % 3, "x", at) for at, vector in enumerate(vectors)]
    rows.append(rows[20])
    broken = [None, [], [None] + [0.0] * 15, [math.nan] * 16, [math.inf] + [0.0] * 15, [0.5] * 4]
    return rows + [(1 + 3 * at, vector, 1, None, None) for at, vector in enumerate(broken)]


def usable(rows):
    kept = [row for row in rows if row[1] and len(row[1]) == 16 and all(c is not None and math.isfinite(c) for c in row[1])]
    return kept, np.array([row[1] for row in kept], float)


def plain_codes(rows, rounds=vector_codes.ROUNDS):
    """Every part compared with every entry, in every round."""
    kept, values = usable(rows)
    parts = np.floor(values * 4096).astype(int).reshape(len(kept), 8, -1)
    first = {row[0]: part for row, part in zip(kept, parts)}
    books = np.array([first[key] for key in sorted(first)[:16]]).transpose(1, 0, 2)
    for number in range(rounds + 1):
        distances = ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        if number < rounds:
            for part, entry in np.ndindex(*books.shape[:2]):
                members = parts[codes[:, part] == entry, part]
                if len(members):
                    books[part, entry] = members.sum(axis=0) // len(members)
    return sorted((row[0], *code, *error) for row, code, error in zip(kept, codes.tolist(), distances.min(axis=2).tolist())), books


def test_codes_equal_those_of_comparing_everything(spark):
    rows = vector_rows()
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))
    expected, expected_books = plain_codes(rows)
    assert np.array_equal(books, expected_books)
    assert sorted((row["kept"]["vec_id"], *row["codes"], *row["errors"]) for row in coded.collect()) == expected


def test_few_vectors_give_few_entries_and_none_give_no_rows(spark):
    rows = vector_rows()[:3]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert books.shape == (8, 3, 2)
    assert [row["errors"] for row in coded.collect()] == [[0] * 8] * 3
    coded, books = vector_codes.compress_vectors(spark.createDataFrame([(1, None, 1, None, None)], SCHEMA))
    assert coded.count() == 0 and books.size == 0


def test_unmoved_balls_keep_their_members_without_a_comparison():
    entries = np.array([[[0], [10], [100]]])
    balls = vector_codes.Balls(entries, np.array([[2.0, 2.0, 2.0]]), np.array([[False, False, True]]))
    codes, errors = np.array([[0], [1], [2]]), np.array([[-1], [-1], [-1]])
    vector_codes.reassign(balls, np.array([[[1]], [[11]], [[99]]]), codes, errors)
    assert codes.ravel().tolist() == [0, 1, 2] and errors.ravel().tolist() == [-1, -1, 1]


def test_embedding_codes_digest_and_label_errors(spark, tmp_path):
    rows = vector_rows()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_codes.embedding_codes(spark, str(tmp_path)).collect()
    expected, books = plain_codes(rows)
    labels = {row[0]: row[2] for row in rows if row[3]}
    totals = {}
    for key, *values in expected:
        totals[labels[key]] = totals.get(labels[key], 0) + sum(values[8:])
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    assert sorted(map(tuple, found)) == [
        (key, "".join(f"{code:02x}" for code in values[:8]), sum(values[8:]), totals[labels[key]], digest) for key, *values in expected
    ]


@pytest.mark.parametrize(
    "values",
    [np.linspace(1, 5, 40), np.r_[3, 3 + 1e-9, 3 - 1e-9, 1, 1 + 1e-6, np.linspace(0.1, 0.5, 30)], np.r_[1, 1, 1, 0, 0, 5.0], np.ones(9), np.zeros(3)],
)
def test_eigenvectors_are_exact_also_for_close_values(values):
    basis = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values), len(values))))[0]
    matrix = (basis * values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigen(matrix)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitening_against_numpy(spark):
    rows = vector_rows()
    done, fitted = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(3))
    kept, values = usable(rows)
    whole = np.floor(values * 1024).astype(int) + 100_000
    count, sums = len(whole), whole.sum(axis=0)
    centred = whole - sums / count
    covariance = centred.T @ centred / count
    shares, axes = np.linalg.eigh(covariance)
    expected = centred @ axes[:, :-9:-1] / np.sqrt(shares[:-9:-1])
    found = sorted(done.collect(), key=lambda row: (row["kept"]["vec_id"], row["kept"]["codes"]))
    order = sorted(range(count), key=lambda at: (kept[at][0], kept[at][4]))
    whitened = np.array([row["whitened"] for row in found])
    signs = np.sign((whitened * expected[order]).sum(axis=0))
    assert np.allclose(whitened * signs, expected[order], atol=1e-9)
    assert [row["deviation"] for row in found] == ((count * whole - sums) ** 2).sum(axis=1)[order].tolist()
    assert np.allclose(fitted.explained, shares[:-9:-1] / np.trace(covariance))
    assert fitted.count == count and fitted.identity_error < 1e-9


def test_whitening_without_variance_or_vectors(spark):
    done, fitted = whitening.whiten(spark.createDataFrame([(1, [0.5, 0.25], 1, None, None)] * 2, SCHEMA))
    assert [(row["deviation"], row["whitened"]) for row in done.collect()] == [(0, [0.0, 0.0])] * 2
    assert fitted.identity_error is None
    done, fitted = whitening.whiten(spark.createDataFrame([], SCHEMA))
    assert done.count() == 0 and fitted.count == 0


def test_whitened_embeddings_have_a_row_per_component(spark, tmp_path):
    spark.createDataFrame(vector_rows(), SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = whitening.whitened_embeddings(spark, str(tmp_path)).where("vec_id = 3").orderBy("component").collect()
    assert [row["component"] for row in rows] == list(range(1, 9))
    assert len({(row["n"], row["deviation"], row["identity_error"]) for row in rows}) == 1
