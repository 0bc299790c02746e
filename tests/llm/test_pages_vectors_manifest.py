"""Main texts of pages, whitened embeddings and the hash tree, each against a plain version or known rows."""

from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureloom.llm import main_text, merkle, queries, whitening

PAGE = """<!DOCTYPE html><html><head><title>Not me</title><style>p{margin:0}</style><script>var t="</p>";</script></head>
<body><nav><ul><li><a href="/a">Home</a></li><li><a href='/b>'>News and more</a></li></ul></nav>
<article><h1>A   title</h1><p>First&nbsp;&amp; last,<br>in one <b>bo</b>ld line<p>Second <a href=x>linked</a> one.
<div class="ad-slot">Buy now, and buy many more of these things.</div><!-- a <p>note</p> --><p>Third &lt;p&gt;.</p>
<ul><li>One</li><li>Two</ul><section class="reader-comments"><p>I do not agree with any of it at all.</p></section>
<form><p>Your name</p></form></article><aside><p>See also this</p></aside><footer>&copy; us</footer>"""


def texts(spark, pages):
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    found = main_text.extract_text(rows.withColumn("url", F.lit("u")).withColumn("text", F.lit("clash"))).collect()
    return [row.text for row in sorted(found, key=lambda row: row.page_id)]


def test_main_text_of_made_pages(spark):
    plain = "<body><div><a>One</a> <a>Two</a></div><p>" + "Words of a text. " * 9 + "</p><p>End.</p>"
    long = "<article><p>" + "word " * 300_000 + "</p>" + "<b>" * 20_000 + "<p>" * 20_000 + "end</article>"
    found = texts(spark, [PAGE, None, "", "<p></p>", plain, long, PAGE, "a < b & c", "<p>open <a href='never closed"])
    article = "A title\n\nFirst & last, in one bold line\n\nSecond linked one.\n\nThird <p>.\n\nOne\n\nTwo"
    assert found[0] == found[6] == article
    assert found[1:4] == ["", "", ""]
    assert found[4] == ("Words of a text. " * 9).strip() + "\n\nEnd."
    assert found[5] == ("word " * 300_000).strip() + "\n\nend"
    assert found[7:] == ["a < b & c", "open"]


def test_tag_costs_follow_labelled_pages(spark):
    costs = main_text.tag_costs(spark.createDataFrame([(PAGE,)] * 5, "html string"))
    assert costs["nav"] > costs["p"] == main_text.CHEAPEST
    assert main_text.tag_costs(spark.createDataFrame([("<p>No article</p>",)], "html string")) == {}


@pytest.mark.parametrize("size,many", [(1, 5), (4, 3), (12, 200)])
def test_rank_one_updates_equal_the_scatter_matrix(size, many):
    vectors = np.random.default_rng(size).integers(-50, 50, (many, size)).astype(float)
    vectors[:, -1] = vectors[:, 0]  # a direction without variance
    halves = []
    for half in (vectors[: many // 2], vectors[many // 2 :]):
        found = whitening.Spectrum(0, np.zeros(size), np.zeros(size), np.eye(size))
        for vector in half:
            found = whitening.with_vector(found, vector)
        halves.append(found)
    whole = whitening.joined(*halves)
    scatter = np.cov(vectors.T, bias=True).reshape(size, size) * many
    assert np.allclose((whole.basis * whole.values) @ whole.basis.T, scatter, atol=1e-8 * max(1, np.abs(scatter).max()))
    assert np.allclose(whole.basis.T @ whole.basis, np.eye(size), atol=1e-12)


def test_whitened_embeddings_match_numpy(spark):
    vectors = np.random.default_rng(3).normal(size=(300, 6)) * [6, 5, 4, 3, 2, 1]
    rows = [(i, v.tolist(), "c") for i, v in enumerate(vectors)] + [(300, vectors[0].tolist(), "c")]  # a repeated vector
    odd = [(400, None, "c"), (401, [1.0] * 5 + [None], "c"), (402, [float("nan")] * 6, "c"), (403, [1.0], None), (404, [], "c")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, x string").repartition(20)
    found, fitted = whitening.whitened_embeddings(frame, most=4)
    found = {row.vec_id: row for row in found.collect()}
    assert sorted(found) == list(range(301)) and fitted.n == 300
    x = np.floor(vectors * whitening.SCALE).astype(int) + whitening.OFFSET
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ basis[:, :1:-1] / np.sqrt(values[:1:-1])
    got = np.array([found[i].whitened for i in range(300)])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-8)
    assert np.allclose(fitted.variances, values[:1:-1]) and fitted.identity_error < 1e-10
    assert all(found[i].deviation == int(((300 * x[i] - x.sum(0)) ** 2).sum()) for i in range(300))
    assert found[300].whitened == found[0].whitened


def test_no_usable_vectors_give_no_rows(spark):
    for rows in ([], [(1, None)]):
        found, fitted = whitening.whitened_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
        assert fitted is None and found.count() == 0
    one, fitted = whitening.whitened_embeddings(spark.createDataFrame([(1, [1.0, 2.0])], "vec_id long, embedding array<float>"))
    assert [tuple(r) for r in one.collect()] == [(1, [], 0)] and fitted.n == 1


def digest(text):
    return sha256(text.encode()).hexdigest()


def climbed(nodes):
    """The root of a tree and, for each leaf, the siblings to its left and right on every level."""
    places, paths, level = list(range(len(nodes))), [[] for _ in nodes], nodes
    while len(level) > 1:
        for path, place in zip(paths, places, strict=True):
            first = place // 3 * 3
            path.append(("".join(level[first:place]), "".join(level[place + 1 : first + 3])))
        places = [place // 3 for place in places]
        level = ["".join(level[i : i + 3]) for i in range(0, len(level), 3)]
        level = [digest(node) for node in level]
    return level[0], paths


def expected_proofs(docs):
    def leaf(doc, text):
        values = (*doc[:4], text)
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    sources = sorted({doc[1] for doc in docs}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted(d for d in docs if d[1] == source) for source in sources]
    trees = [climbed([leaf(d, d[4]) for d in group]) for group in groups]
    root, above = climbed([subroot for subroot, _ in trees])
    for group, (subroot, paths), upper in zip(groups, trees, above, strict=True):
        for doc, lower in zip(group, paths, strict=True):
            text = doc[4].replace("\n", "") if doc[4] and crc32(str(doc[0]).encode()) % 2 == 0 else doc[4]
            folded = leaf(doc, text)
            for left, right in lower + upper:
                folded = digest(left + folded + right)
            proof = digest("".join(left + right for left, right in lower + upper))
            yield doc[0], leaf(doc, doc[4]), subroot, root, proof, folded, folded == root


def test_proofs_match_a_plain_tree(spark, tmp_dir):
    docs = [(i, "hot", "en", i, f"line {i}\nnext") for i in range(0, 4000, 2)]  # several tiers of node rows
    docs += [(1, None, None, None, None), (3, "é", "fr", 2, ""), (5, "z", "en", 5, "a\nb"), (7, "z", "en", 3, "a b")]
    docs += [(9 + 2 * i, f"site {i}", "en", 1, "x\n") for i in range(900)]
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    spark.createDataFrame(docs, schema).repartition(7).write.parquet(f"{tmp_dir}/documents.parquet")
    found = {tuple(row) for row in queries.manifest_proofs(spark, tmp_dir).collect()}
    assert found == set(expected_proofs(docs))


def test_manifest_of_repeated_rows_rows_without_id_and_none(spark):
    schema = "doc_id long, source string, digest binary, claimed binary, up string"
    same = bytes(32)
    rows = [(None, None, same, same, "x"), (None, None, same, same, "x"), (2, "a", same, bytes(31) + b"1", "x")]
    checked = merkle.verify(merkle.build_manifest(spark.createDataFrame(rows, schema))).collect()
    assert sorted((row.doc_id or 0, row.verified) for row in checked) == [(0, True), (0, True), (2, False)]
    assert merkle.verify(merkle.build_manifest(spark.createDataFrame([], schema))).count() == 0
